SELECT row_id, raw.sheet_id, code, CASE code
    WHEN 'bad_year' THEN concat('the year ''', raw.release_year, ''' isn''t a whole number')
    WHEN 'date_without_score'
    THEN concat('there is a listening date, but the score ''', raw.score, ''' is no number')
    WHEN 'bad_date' THEN concat('the listening date ''', raw.listened_on, ''' isn''t a day serial')
    WHEN 'score_without_date' THEN concat('the score ''', raw.score, ''' has no listening date')
    ELSE concat('the artist ids ''', raw.main_artists, ''' aren''t all whole numbers')
    END AS message
FROM ${checked_rows} JOIN sheet_rows raw USING (row_id)
WHERE code IS NOT NULL
