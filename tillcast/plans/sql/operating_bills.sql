-- The bills that count for staffing.
-- uses: timed_bills
SELECT * FROM timed_bills WHERE daypart <> 'Other'
