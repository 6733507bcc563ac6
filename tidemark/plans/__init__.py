"""Jobs that write layers: window refreshes, loads, replays and validation."""
