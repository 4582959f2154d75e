-- Per county: distinct applications, originations, denials, median whole-number income.
WITH apps AS (
  SELECT DISTINCT as_of_year, respondent_id, sequence_number, state_code, county_code, action_taken_name,
         CASE WHEN regexp_full_match(applicant_income_000s, '[+-]?\d+') THEN TRY_CAST(applicant_income_000s AS BIGINT) END AS income
  FROM loan_application WHERE county_code IS NOT NULL
)
SELECT state_code, county_code, count(*) AS n_applications,
       count(*) FILTER (WHERE action_taken_name = 'Loan originated') AS n_originated,
       count(*) FILTER (WHERE action_taken_name = 'Application denied by financial institution') AS n_denied,
       CAST(median(CAST(income AS DOUBLE)) AS DOUBLE) AS median_income
FROM apps GROUP BY state_code, county_code
