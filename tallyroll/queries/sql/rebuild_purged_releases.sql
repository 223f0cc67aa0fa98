-- A purge takes nothing that a release is made from.
SELECT * FROM {{backfill_release_history}}
