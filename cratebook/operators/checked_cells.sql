-- Each row of `raw_rows`, which the enclosing query defines: its values, parts and reject code.
WITH cell_values AS (
    SELECT row_id, sheet_id, space,
        trim(regexp_replace(coalesce(COLUMNS(* EXCLUDE (row_id, sheet_id, space)), ''),
            '^=T\("([^\n]*)"\)\z', '\1'), space)
    FROM raw_rows, ${white_space}
), cell_parts AS (
    SELECT row_id, field, list(trim(piece, space) ORDER BY position) AS parts
    FROM (
        SELECT row_id, field, space, unnest(pieces) AS piece,
            generate_subscripts(pieces, 1) AS position
        FROM (
            SELECT *, string_split(cell, if(contains(cell, ';'), ';', '|')) AS pieces
            FROM cell_values UNPIVOT (cell FOR field IN (reasons, genres, styles, main_artists))
        )
    )
    WHERE trim(piece, space) <> ''
    GROUP BY ALL
), row_parts AS (
    SELECT row_id,
        any_value(parts) FILTER (field = 'reasons') AS reason_list,
        any_value(parts) FILTER (field = 'genres') AS genre_list,
        any_value(parts) FILTER (field = 'styles') AS style_list,
        any_value(parts) FILTER (field = 'main_artists') AS artist_list
    FROM cell_parts GROUP BY row_id
), parsed AS (
    SELECT cell_values.* EXCLUDE (space),
        coalesce(reason_list, []) AS reason_parts,
        coalesce(genre_list, []) AS genre_parts,
        coalesce(style_list, []) AS style_parts,
        list_transform(coalesce(artist_list, []), lambda part:
            if(regexp_full_match(part, '[+-]?[0-9]+'), try_cast(part AS BIGINT), NULL)) AS ids,
        if(regexp_full_match(score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(score AS DOUBLE)), try_cast(score AS DOUBLE), NULL) AS number,
        if(regexp_full_match(release_year, '[+-]?[0-9]+'),
            try_cast(release_year AS INTEGER), NULL) AS year,
        if(regexp_full_match(listened_on, '[+-]?[0-9]+'),
            try_cast(listened_on AS INTEGER), NULL) AS serial
    FROM cell_values LEFT JOIN row_parts USING (row_id)
)
SELECT *, CASE
    WHEN release_year <> '' AND year IS NULL THEN 'bad_year'
    WHEN listened_on <> '' AND number IS NULL THEN 'date_without_score'
    WHEN listened_on <> '' AND (serial BETWEEN -693594 AND 2958465) IS NOT TRUE THEN 'bad_date'
    WHEN listened_on = '' AND number IS NOT NULL THEN 'score_without_date'
    WHEN list_count(ids) < len(ids) THEN 'bad_artist_id' END AS code
FROM parsed
