"""Queries the dead-letter records in a store's directory. Dead letters sent to Kafka are not included."""

from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import from_json

from tallyhouse.sources.messages import DEAD_LETTER_SCHEMA, decode_messages
from tallyhouse.sources.pieces import DATA_FILE, count_rows_by_file
from tallyhouse.sources.store import DEAD_LETTERS, Store


def count_dead_letters_by_file(store: Store, condition: Column) -> dict[str, int]:
    """Count the dead letters that match ``condition`` in each file, omitting files with no matches.

    The condition can reference a dead letter's ``sent_at``, and the ``payload`` and raw fields of the original message.
    """
    if not (directory := store.root / DEAD_LETTERS).exists():
        return {}
    lines = store.spark.read.text(str(directory), recursiveFileLookup=True)
    dead_letters = lines.select(
        from_json("value", DEAD_LETTER_SCHEMA).alias("letter"), "_metadata.file_path"
    )
    message_columns = (
        "letter.message AS payload",
        "try_cast(letter.timestamp AS timestamp) AS sent_at",
    )
    matches = decode_messages(
        dead_letters.selectExpr(f"file_path AS {DATA_FILE}", *message_columns)
    ).filter(condition)
    return {
        unquote(file): count
        for file, count in sorted(count_rows_by_file(matches).items())
    }
