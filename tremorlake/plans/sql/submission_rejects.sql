SELECT submission_id, region, year, magnitude, reason FROM checked_forms WHERE reason IS NOT NULL
