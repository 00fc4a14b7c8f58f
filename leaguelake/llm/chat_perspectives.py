"""Chat training data from every participant's point of view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Renders each conversation once for every participant, with that speaker as the assistant.

    `turns` has conv_id, turn, role (the speaker) and text; other columns are left out. A row comes
    back for every turn and perspective: conv_id, perspective, turn, speaker, role, rendered,
    mask_start, mask_end (long, code points of `rendered` that are trained on; both 0 for turns of
    others). Joined in the order of `turn`, the rows of one perspective are the whole dialogue; they
    stay apart so that no conversation, however long, must fit into one task.

    The perspective's own turns have the role assistant, other speakers are users with their name
    in the header. `system` is an instruction, never a participant. A turn without speaker belongs
    to a user named unknown, who has no perspective; a null text is empty. Marks of the format
    inside a text or name are broken by a backslash, and a name stays on one line. Repeated turns stay repeated; a conversation without
    participants gives no rows."""
    turns = turns.select("conv_id", "turn", F.col("role").alias("speaker"), F.coalesce("text", F.lit("")).alias("text"))
    speakers = turns.where("speaker is not null and speaker <> 'system'").select(F.col("conv_id").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.col("speaker").eqNullSafe(F.col("perspective"))
    harmless = lambda text: F.replace(text, F.lit("<|"), F.lit("<\\|"))
    role = F.when(own, "assistant").when(F.col("speaker") == "system", "system").otherwise("user")
    name = F.when(F.col("role") == "user", F.concat(F.lit(" name="), harmless(F.translate(F.coalesce("speaker", F.lit("unknown")), "\n", " ")))).otherwise("")
    header = F.concat(F.lit(OPEN), "role", name, F.lit("\n"))
    start = F.char_length("header").cast("long")
    return (
        turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
        .withColumn("role", role)
        .withColumns({"header": header, "body": F.concat(harmless(F.col("text")), F.lit(CLOSE))})
        .select(
            "conv_id", "perspective", "turn", "speaker", "role",
            F.concat("header", "body").alias("rendered"),
            F.when(F.col("role") == "assistant", start).otherwise(0).alias("mask_start"),
            F.when(F.col("role") == "assistant", start + F.char_length("body")).otherwise(0).cast("long").alias("mask_end"),
        )
    )
