-- user_profile: reference result in DuckDB SQL over the views tweets, tweet_user, stopwords and lexicon.
WITH ments AS (
  SELECT id, created_at, user_id, unnest(range(len(entities.user_mentions))) AS pos, unnest(entities.user_mentions) AS m
  FROM tweets
),
tc AS (SELECT arg_min(screen_name, struct_pack(a := id, b := screen_name)) AS screen_name, count(*) AS tweet_count FROM tweets GROUP BY user_id),
pub AS (SELECT substring(split_part(text, ' ', 1), 3) AS screen_name, count(*) AS public_count FROM tweets WHERE starts_with(text, '.@') GROUP BY 1 HAVING count(*) > 5),
rr AS (SELECT in_reply_to_screen_name AS screen_name, count(*) AS replies_received FROM tweets WHERE in_reply_to_screen_name != 'null' GROUP BY 1),
rts AS (SELECT substring(split_part(split_part(text, ': ', 1), ' ', 2), 2) AS screen_name, count(*) AS retweet_count FROM tweets WHERE starts_with(text, 'RT @') GROUP BY 1 HAVING count(*) > 5),
men AS (SELECT arg_min(m.name, struct_pack(a := id, b := pos, c := m.name)) AS name, m.screen_name AS screen_name, count(*) AS mention_count FROM ments GROUP BY m.screen_name),
profile AS (
  SELECT tc.screen_name, men.name, tc.tweet_count, rts.retweet_count, pub.public_count, men.mention_count, rr.replies_received
  FROM tc
  FULL JOIN pub ON tc.screen_name = pub.screen_name
  FULL JOIN rr ON tc.screen_name = rr.screen_name
  FULL JOIN rts ON tc.screen_name = rts.screen_name
  FULL JOIN men ON tc.screen_name = men.screen_name
)
SELECT * FROM profile
