"""Column and free-text tokenization, without the file-level checks."""

from pyspark.sql import DataFrame, SparkSession

from cardveil.operators import near_misses, segments, tokenize
from cardveil.plans.warehouse import NOTE_COLUMNS, Warehouse
from cardveil.sources.extracts import with_stable_row_id


def _note_segments(tables: Warehouse) -> DataFrame:
    segments_df = segments.number_segments(
        tables.to_search("card_notes"), "note_id", NOTE_COLUMNS
    )
    return segments.attach_segment_tokens(segments_df, tables.tokenizer())


def tokenize_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each authorization's card and account numbers, labeling each token as stored or newly minted."""
    warehouse = Warehouse(spark, data_dir)
    auths_df = warehouse["card_auths"].select(
        "auth_id", "file_name", "card_no", "account_no"
    )
    return tokenize.tokenize_with_origins(
        auths_df, warehouse.tokenizer(), card="card_no", account="account_no"
    ).rows


def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the card numbers in each document with tokens, leaving all other text unchanged."""
    warehouse = Warehouse(spark, data_dir)
    documents_df = (
        warehouse.to_search("documents")
        .select("doc_id", "text")
        .withColumnRenamed("text", "protected_text")
    )
    return tokenize.tokenize_text(
        documents_df, "protected_text", warehouse.tokenizer()
    ).rows


def tokenize_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the card numbers in each web page's URL and HTML, using the same token for a card in both."""
    warehouse = Warehouse(spark, data_dir)
    return tokenize.tokenize_text_columns(
        warehouse.to_search("pages"), ["url", "html"], warehouse.tokenizer()
    ).rows


def extract_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each candidate card number from the notes, with its position, Luhn check result and key."""
    return segments.list_candidates(
        Warehouse(spark, data_dir).to_search("card_notes"), "note_id", NOTE_COLUMNS
    )


def segment_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the notes into numbered segments with tokens, from which both raw and protected text can be rebuilt."""
    return _note_segments(Warehouse(spark, data_dir))


def reassemble_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the notes' protected text from their segments, as a cross-check of direct tokenization."""
    warehouse = Warehouse(spark, data_dir)
    texts_df = segments.reassemble_text(_note_segments(warehouse), "note_id")
    notes_df = warehouse["card_notes"].select("note_id", *NOTE_COLUMNS)
    return segments.attach_text_columns(notes_df, texts_df, "note_id", NOTE_COLUMNS)


def scan_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored card numbers that would remain in cleartext in protected notes because of their formatting."""
    warehouse = Warehouse(spark, data_dir)
    return near_misses.scan_blind_spots(
        warehouse.to_search("card_notes"),
        "note_id",
        NOTE_COLUMNS,
        warehouse.token_map(),
    )


def mistyped_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbers in notes that differ from a stored card by one digit but fail Luhn, so remain in cleartext."""
    warehouse = Warehouse(spark, data_dir)
    return near_misses.mistyped_cards(
        warehouse.to_search("card_notes"),
        "note_id",
        NOTE_COLUMNS,
        warehouse.token_map(),
    )


def stable_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique, deterministic row ID to every authorization, including exact duplicates."""
    return with_stable_row_id(Warehouse(spark, data_dir)["card_auths"])
