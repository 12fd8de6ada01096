-- uses: windowed_elements
SELECT * EXCLUDE (is_kept) FROM windowed_elements WHERE is_kept
