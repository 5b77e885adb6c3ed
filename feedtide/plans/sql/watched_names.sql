-- Every mention of a name in a watchlist.
SELECT unnest(string_split(subreddits, ',')) AS subreddit FROM watchlists
