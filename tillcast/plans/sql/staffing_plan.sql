-- uses: planned_shifts
SELECT client_id, date, daypart, predicted_bills, required_staff FROM planned_shifts
