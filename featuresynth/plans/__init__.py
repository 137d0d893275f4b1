"""Multi-step jobs with side effects: the seed load, exports and publish steps."""
