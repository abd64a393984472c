-- The ledger with one row per store and day.
SELECT DISTINCT * FROM daily_ledger
