"""Models trained on the feeds: delays, durations, delivery times, order volume and operating zones."""
