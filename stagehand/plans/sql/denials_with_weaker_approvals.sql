-- Denied applications against every approval of the same year, lender and purpose.
WITH apps AS (
  SELECT DISTINCT as_of_year, respondent_id, sequence_number, applicant_ethnicity, applicant_sex_name, action_taken_name, loan_purpose_name,
         CAST(applicant_income_000s AS BIGINT) AS income, CAST(loan_amount_000s AS BIGINT) AS amount
  FROM loan_application
  WHERE regexp_full_match(applicant_income_000s, '[+-]?\d+') AND regexp_full_match(loan_amount_000s, '[+-]?\d+')
)
SELECT d.as_of_year, d.respondent_id, d.sequence_number, d.applicant_ethnicity, d.applicant_sex_name,
       count(a.sequence_number) AS n_comparable,
       count(a.sequence_number) FILTER (WHERE a.income <= d.income AND a.amount >= d.amount) AS n_weaker
FROM apps d LEFT JOIN apps a
  ON a.action_taken_name IN ('Loan originated', 'Application approved but not accepted')
 AND a.as_of_year = d.as_of_year AND a.respondent_id = d.respondent_id AND a.loan_purpose_name IS NOT DISTINCT FROM d.loan_purpose_name
WHERE d.action_taken_name = 'Application denied by financial institution'
GROUP BY ALL
