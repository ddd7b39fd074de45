SELECT * FROM channel_performance
