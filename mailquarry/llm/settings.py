"""Rules, thresholds and weights used by the built-in queries and the pipeline."""

from mailquarry.llm.mixing import MixLevel, MixRecipe

SITE_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
# Gambling, adult and pharmacy spam sites, ads, login pages and executable downloads.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^betting^",
    "^porn^",
    "^xxx^",
    "^viagra^",
    "^pills^",
    "^adserver.",
    "/ads/*.js^",
    "/wp-login.php^",
    "/download/*.exe^",
)

MIN_QUALITY = 0.3
QUALITY_METADATA = ("n_chars",)
# Holdout splits as (num_folds, fold_index): documents used for evaluation, never for training.
QUALITY_HOLDOUT = (5, 0)
LANGUAGE_HOLDOUT = (3, 1)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# The tokenizer files are read from the directory set in this environment variable.
VOCABULARY_DIR_ENV_VAR = "TOKENIZER_DIR"
VOCABULARY_FILE = "byte_bpe_50k.json"
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

# Sources that are not listed belong to the default domain.
DEFAULT_DOMAIN = "web"
DOMAIN_SOURCES = {
    "books": ("src1", "src2", "src3"),
    "encyclopedia": ("src4", "src5"),
    "news": ("src6", "src7", "src8", "src9"),
}
RECIPE = MixRecipe(
    levels=(
        MixLevel(
            "domain", {"web": 0.5, "books": 0.2, "encyclopedia": 0.15, "news": 0.15}
        ),
        MixLevel("lang", {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}, default=0.02),
        MixLevel("source"),
    ),
    corpus_share=0.8,
    max_epochs=2,
    seed=1,
)
