SELECT id AS comment_id, content
FROM track_comments
WHERE regexp_matches(content, '(?i)(^|[^\pL\p{Nd}])amaz(ing|ed|es|e|s)?($|[^\pL\p{Nd}])')
  AND regexp_matches(content, '(?i)(^|[^\pL\p{Nd}])track(ing|ed|es|e|s)?($|[^\pL\p{Nd}])')
