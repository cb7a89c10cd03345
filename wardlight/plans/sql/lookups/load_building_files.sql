-- The tax lots as they come back from CSV.
SELECT lot_id, nullif(COLUMNS(* EXCLUDE (lot_id)), '') FROM tax_lots
