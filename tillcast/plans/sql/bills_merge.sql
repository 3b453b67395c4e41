-- uses: merged_bills
SELECT * RENAME (bill_created_by AS employee_id) FROM merged_bills
