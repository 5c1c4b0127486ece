WITH store AS ${stored_records}
SELECT * EXCLUDE (defect) FROM ${described_records} WHERE defect IS NULL
