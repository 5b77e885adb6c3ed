-- The rows of the community forecast, without the prediction.
SELECT * FROM {{hourly_upvote_gains}} WHERE snapshotted_on >= DATE '2024-03-25'
