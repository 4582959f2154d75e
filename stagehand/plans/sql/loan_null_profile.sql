-- NULL, empty and 'NA' counts per register column.
SELECT 'as_of_year' AS column_name, count(*) FILTER (WHERE as_of_year IS NULL) AS n_null, count(*) FILTER (WHERE as_of_year = '') AS n_empty, count(*) FILTER (WHERE as_of_year = 'NA') AS n_na, count(*) FILTER (WHERE as_of_year IS NULL OR as_of_year = '' OR as_of_year = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'respondent_id' AS column_name, count(*) FILTER (WHERE respondent_id IS NULL) AS n_null, count(*) FILTER (WHERE respondent_id = '') AS n_empty, count(*) FILTER (WHERE respondent_id = 'NA') AS n_na, count(*) FILTER (WHERE respondent_id IS NULL OR respondent_id = '' OR respondent_id = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'agency_name' AS column_name, count(*) FILTER (WHERE agency_name IS NULL) AS n_null, count(*) FILTER (WHERE agency_name = '') AS n_empty, count(*) FILTER (WHERE agency_name = 'NA') AS n_na, count(*) FILTER (WHERE agency_name IS NULL OR agency_name = '' OR agency_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'loan_type_name' AS column_name, count(*) FILTER (WHERE loan_type_name IS NULL) AS n_null, count(*) FILTER (WHERE loan_type_name = '') AS n_empty, count(*) FILTER (WHERE loan_type_name = 'NA') AS n_na, count(*) FILTER (WHERE loan_type_name IS NULL OR loan_type_name = '' OR loan_type_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'property_type_name' AS column_name, count(*) FILTER (WHERE property_type_name IS NULL) AS n_null, count(*) FILTER (WHERE property_type_name = '') AS n_empty, count(*) FILTER (WHERE property_type_name = 'NA') AS n_na, count(*) FILTER (WHERE property_type_name IS NULL OR property_type_name = '' OR property_type_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'loan_purpose_name' AS column_name, count(*) FILTER (WHERE loan_purpose_name IS NULL) AS n_null, count(*) FILTER (WHERE loan_purpose_name = '') AS n_empty, count(*) FILTER (WHERE loan_purpose_name = 'NA') AS n_na, count(*) FILTER (WHERE loan_purpose_name IS NULL OR loan_purpose_name = '' OR loan_purpose_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'owner_occupancy_name' AS column_name, count(*) FILTER (WHERE owner_occupancy_name IS NULL) AS n_null, count(*) FILTER (WHERE owner_occupancy_name = '') AS n_empty, count(*) FILTER (WHERE owner_occupancy_name = 'NA') AS n_na, count(*) FILTER (WHERE owner_occupancy_name IS NULL OR owner_occupancy_name = '' OR owner_occupancy_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'loan_amount_000s' AS column_name, count(*) FILTER (WHERE loan_amount_000s IS NULL) AS n_null, count(*) FILTER (WHERE loan_amount_000s = '') AS n_empty, count(*) FILTER (WHERE loan_amount_000s = 'NA') AS n_na, count(*) FILTER (WHERE loan_amount_000s IS NULL OR loan_amount_000s = '' OR loan_amount_000s = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'action_taken_name' AS column_name, count(*) FILTER (WHERE action_taken_name IS NULL) AS n_null, count(*) FILTER (WHERE action_taken_name = '') AS n_empty, count(*) FILTER (WHERE action_taken_name = 'NA') AS n_na, count(*) FILTER (WHERE action_taken_name IS NULL OR action_taken_name = '' OR action_taken_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'state_name' AS column_name, count(*) FILTER (WHERE state_name IS NULL) AS n_null, count(*) FILTER (WHERE state_name = '') AS n_empty, count(*) FILTER (WHERE state_name = 'NA') AS n_na, count(*) FILTER (WHERE state_name IS NULL OR state_name = '' OR state_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'state_abbr' AS column_name, count(*) FILTER (WHERE state_abbr IS NULL) AS n_null, count(*) FILTER (WHERE state_abbr = '') AS n_empty, count(*) FILTER (WHERE state_abbr = 'NA') AS n_na, count(*) FILTER (WHERE state_abbr IS NULL OR state_abbr = '' OR state_abbr = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'state_code' AS column_name, count(*) FILTER (WHERE state_code IS NULL) AS n_null, count(*) FILTER (WHERE state_code = '') AS n_empty, count(*) FILTER (WHERE state_code = 'NA') AS n_na, count(*) FILTER (WHERE state_code IS NULL OR state_code = '' OR state_code = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'county_name' AS column_name, count(*) FILTER (WHERE county_name IS NULL) AS n_null, count(*) FILTER (WHERE county_name = '') AS n_empty, count(*) FILTER (WHERE county_name = 'NA') AS n_na, count(*) FILTER (WHERE county_name IS NULL OR county_name = '' OR county_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'county_code' AS column_name, count(*) FILTER (WHERE county_code IS NULL) AS n_null, count(*) FILTER (WHERE county_code = '') AS n_empty, count(*) FILTER (WHERE county_code = 'NA') AS n_na, count(*) FILTER (WHERE county_code IS NULL OR county_code = '' OR county_code = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'census_tract_number' AS column_name, count(*) FILTER (WHERE census_tract_number IS NULL) AS n_null, count(*) FILTER (WHERE census_tract_number = '') AS n_empty, count(*) FILTER (WHERE census_tract_number = 'NA') AS n_na, count(*) FILTER (WHERE census_tract_number IS NULL OR census_tract_number = '' OR census_tract_number = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'applicant_ethnicity' AS column_name, count(*) FILTER (WHERE applicant_ethnicity IS NULL) AS n_null, count(*) FILTER (WHERE applicant_ethnicity = '') AS n_empty, count(*) FILTER (WHERE applicant_ethnicity = 'NA') AS n_na, count(*) FILTER (WHERE applicant_ethnicity IS NULL OR applicant_ethnicity = '' OR applicant_ethnicity = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'applicant_ethnicity_name' AS column_name, count(*) FILTER (WHERE applicant_ethnicity_name IS NULL) AS n_null, count(*) FILTER (WHERE applicant_ethnicity_name = '') AS n_empty, count(*) FILTER (WHERE applicant_ethnicity_name = 'NA') AS n_na, count(*) FILTER (WHERE applicant_ethnicity_name IS NULL OR applicant_ethnicity_name = '' OR applicant_ethnicity_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'applicant_race_name_1' AS column_name, count(*) FILTER (WHERE applicant_race_name_1 IS NULL) AS n_null, count(*) FILTER (WHERE applicant_race_name_1 = '') AS n_empty, count(*) FILTER (WHERE applicant_race_name_1 = 'NA') AS n_na, count(*) FILTER (WHERE applicant_race_name_1 IS NULL OR applicant_race_name_1 = '' OR applicant_race_name_1 = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'applicant_sex' AS column_name, count(*) FILTER (WHERE applicant_sex IS NULL) AS n_null, count(*) FILTER (WHERE applicant_sex = '') AS n_empty, count(*) FILTER (WHERE applicant_sex = 'NA') AS n_na, count(*) FILTER (WHERE applicant_sex IS NULL OR applicant_sex = '' OR applicant_sex = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'applicant_sex_name' AS column_name, count(*) FILTER (WHERE applicant_sex_name IS NULL) AS n_null, count(*) FILTER (WHERE applicant_sex_name = '') AS n_empty, count(*) FILTER (WHERE applicant_sex_name = 'NA') AS n_na, count(*) FILTER (WHERE applicant_sex_name IS NULL OR applicant_sex_name = '' OR applicant_sex_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'applicant_income_000s' AS column_name, count(*) FILTER (WHERE applicant_income_000s IS NULL) AS n_null, count(*) FILTER (WHERE applicant_income_000s = '') AS n_empty, count(*) FILTER (WHERE applicant_income_000s = 'NA') AS n_na, count(*) FILTER (WHERE applicant_income_000s IS NULL OR applicant_income_000s = '' OR applicant_income_000s = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'purchaser_type_name' AS column_name, count(*) FILTER (WHERE purchaser_type_name IS NULL) AS n_null, count(*) FILTER (WHERE purchaser_type_name = '') AS n_empty, count(*) FILTER (WHERE purchaser_type_name = 'NA') AS n_na, count(*) FILTER (WHERE purchaser_type_name IS NULL OR purchaser_type_name = '' OR purchaser_type_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'denial_reason_name_1' AS column_name, count(*) FILTER (WHERE denial_reason_name_1 IS NULL) AS n_null, count(*) FILTER (WHERE denial_reason_name_1 = '') AS n_empty, count(*) FILTER (WHERE denial_reason_name_1 = 'NA') AS n_na, count(*) FILTER (WHERE denial_reason_name_1 IS NULL OR denial_reason_name_1 = '' OR denial_reason_name_1 = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'rate_spread' AS column_name, count(*) FILTER (WHERE rate_spread IS NULL) AS n_null, count(*) FILTER (WHERE rate_spread = '') AS n_empty, count(*) FILTER (WHERE rate_spread = 'NA') AS n_na, count(*) FILTER (WHERE rate_spread IS NULL OR rate_spread = '' OR rate_spread = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'lien_status_name' AS column_name, count(*) FILTER (WHERE lien_status_name IS NULL) AS n_null, count(*) FILTER (WHERE lien_status_name = '') AS n_empty, count(*) FILTER (WHERE lien_status_name = 'NA') AS n_na, count(*) FILTER (WHERE lien_status_name IS NULL OR lien_status_name = '' OR lien_status_name = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
UNION ALL
SELECT 'sequence_number' AS column_name, count(*) FILTER (WHERE sequence_number IS NULL) AS n_null, count(*) FILTER (WHERE sequence_number = '') AS n_empty, count(*) FILTER (WHERE sequence_number = 'NA') AS n_na, count(*) FILTER (WHERE sequence_number IS NULL OR sequence_number = '' OR sequence_number = 'NA') AS n_missing, count(*) AS n_rows FROM loan_application
