"""Settings shared by the corpus queries and the pipeline."""

from pyspark.sql import SparkSession

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 1

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.recordloom.surrogates.secret"
INSECURE_DEFAULT_KEY = "not secret, for trial runs only"


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for generating surrogates, or an insecure default.

    With the default key, anyone can check guessed values against the surrogates.
    """
    return spark.conf.get(SURROGATE_KEY_CONF, INSECURE_DEFAULT_KEY)
