SELECT tweet_id, author_id, tweet, tweet_date, country_id FROM tweets
