-- The sheets whose newest pull has a row where the stored sheet has none, or the other way round.
SELECT DISTINCT sheet_id FROM ${align_pulls} WHERE state IN ('stored_only', 'pulled_only')
