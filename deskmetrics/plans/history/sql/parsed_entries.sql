-- Each entry once, with the texts of its fragments; these are null unless the payload is well-formed.
-- The payload's tokens are walked while keeping the path of open elements.
WITH tokenized AS (
    SELECT *, regexp_extract_all(
        payload, '(?s)<!--.*?-->|<!\[CDATA\[.*?\]\]>|<\?.*?\?>|<[^<>]+>|&(?:amp|lt|gt|quot|apos|#\w+);|[^<&]+|.'
    ) AS tokens
    FROM (SELECT DISTINCT * FROM ticket_journal)
),
walked AS (
    SELECT * EXCLUDE (tokens), list_reduce(
        [{token: token, path: '', broken: false, roots: 0, texts: []::VARCHAR[]}
         FOR token IN [''] || tokens IF NOT regexp_matches(token, '^<(!--|\?)')],
        lambda state, next: CASE
            WHEN next.token LIKE '</%' THEN struct_update(
                state,
                path := regexp_replace(state.path, '/[^/]*$', ''),
                broken := state.broken OR NOT suffix(state.path, regexp_extract(next.token, '/[^\s>]*')))
            WHEN regexp_matches(next.token, '^<[^!]') THEN struct_update(
                state,
                path := state.path || IF(next.token LIKE '%/>', '', '/' || regexp_extract(next.token, '[^<\s/>]+')),
                roots := state.roots + (state.path = '')::INTEGER,
                texts := state.texts || IF(
                    state.path || '/' || regexp_extract(next.token, '[^<\s/>]+')
                        = '/parameters/JournalEntryParameterBase/FragmentIds/fragmentId', [''], []))
            WHEN next.token IN ('<', '&') OR state.path = '' AND regexp_matches(next.token, '\S')
                THEN struct_update(state, broken := true)
            WHEN state.path = '/parameters/JournalEntryParameterBase/FragmentIds/fragmentId' THEN struct_update(
                state,
                texts := state.texts[:-2]
                    || [state.texts[-1] || regexp_replace(next.token, '^<!\[CDATA\[|\]\]>$', '', 'g')])
            ELSE state
        END
    ) AS walk
    FROM tokenized
),
checked AS (
    SELECT * EXCLUDE (walk), IF(NOT walk.broken AND walk.roots = 1 AND walk.path = '', walk.texts, NULL) AS texts
    FROM walked
)
SELECT *, [
    nullif(regexp_extract(lower(text), '^\s*([0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})\s*$', 1), '') FOR text IN texts
] AS guids
FROM checked
