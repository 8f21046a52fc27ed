"""Timing data: laps, pit stops and qualifying.

Lap times are the largest dataset and can be heavily skewed towards a single race. Every job first
deduplicates them to one row per race, driver and lap. A driver-race group may then be processed
in a single task, unless it is a hot key itself; an entire race never is.
"""
