-- Export documents with the unwrapped time, the original's text for retweets and no archive id.
SELECT id_str, timezone('UTC', TRY_CAST(created_at."$date" AS TIMESTAMPTZ)) AS created_at,
  CASE WHEN retweeted_status IS NULL THEN text ELSE retweeted_status.text END AS text, favorite_count, favorited, "user".id_str AS user_id
FROM tweet_export
