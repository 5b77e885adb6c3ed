SELECT *, apicall_date + apicall_time::TIME AS seen, hour(apicall_time::TIME)::INTEGER AS hour_of_day
FROM post_observations
