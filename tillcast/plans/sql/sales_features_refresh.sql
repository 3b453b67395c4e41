-- uses: merged_bills
WITH bills AS (FROM merged_bills) FROM {{sales_features}}
