-- Sample company numbers with surrounding spaces removed.
SELECT DISTINCT trim(company_number, ' ') AS company_number FROM sample_targets
