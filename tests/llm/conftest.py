from hypothesis import settings

# Disable deadlines: the first example includes import and table setup time unrelated to the code under test.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")
