from hypothesis import settings

# Disable deadlines: a test's first example includes import and warm-up time, so its timing is not meaningful.
settings.register_profile("untimed", deadline=None)
settings.load_profile("untimed")
