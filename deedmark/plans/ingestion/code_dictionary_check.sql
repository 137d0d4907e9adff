-- Every use and pattern code of the guides or the code lists.
WITH mentions AS (
    SELECT 'use' AS code_kind, use_code AS code, true AS in_list, use_desc AS description FROM use_codes
    UNION ALL SELECT 'pattern', pattern_code, true, pattern_desc FROM pattern_codes
    UNION ALL SELECT 'use', use_code, false, NULL FROM guides
    UNION ALL SELECT 'pattern', pattern_code, false, NULL FROM guides
)
SELECT
    code_kind,
    code,
    bool_or(in_list) AS listed,
    max(description) AS description,
    count(*) FILTER (NOT in_list) AS n_guides
FROM mentions
WHERE code IS NOT NULL
GROUP BY ALL
