-- The row index is left out, as its order is not fixed.
SELECT patient_id, date1, type1, date2, type2 FROM dose_pair
