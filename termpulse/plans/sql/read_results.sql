-- include: results
SELECT feed, seq, emitted_at, pos, name, display_name, sentiment, occurence, image, retweets FROM results
