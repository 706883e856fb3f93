"""Field definitions and per-record producer and consumer rules for the trip, order and product feeds."""
