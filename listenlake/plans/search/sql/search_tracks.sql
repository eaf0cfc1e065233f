SELECT id AS track_id, title
FROM tracks
WHERE regexp_matches(concat_ws(' ', title, lyrics), '(?i)(^|[^\pL\p{Nd}])amaz(ing|ed|es|e|s)?($|[^\pL\p{Nd}])')
  AND regexp_matches(concat_ws(' ', title, lyrics), '(?i)(^|[^\pL\p{Nd}])drum(ing|ed|es|e|s)?($|[^\pL\p{Nd}])')
