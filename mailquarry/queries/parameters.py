"""Parameter values for the built-in queries. Jobs and operators take these as arguments."""

AUTHOR = "ulvan.dremmick@quorvath.example"
AUTHOR_PREFIX = "ulvan.dr"
SIGNATURE = "Ulvan"

KEYWORD = "investigation"
SUBJECT = ("fbi", "investigation")
EXTRA_STOP_WORDS = ("example", "forwarded", "our", "your")

SEED = 42
