-- The valid raw records of the runs in which all valid records are storable.
SELECT * FROM ({{checked_records}})
WHERE valid
QUALIFY bool_and(storable) OVER (PARTITION BY run_id)
