-- The fact table.
SELECT * FROM {facts_of(readings)}
