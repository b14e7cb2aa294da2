"""Document quality classification with a byte-level convolutional network."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from panelrank.llm.batches import annotate
from panelrank.llm.byte_cnn import ByteNetwork, NetworkSettings
from panelrank.llm.corpus import TEXT, sample_labelled_documents

SAMPLE_ROWS = 5_000
SAMPLE_BYTES = 32 << 20
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality using only the raw bytes of the text."""

    network: ByteNetwork

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_bytes: int = SAMPLE_BYTES,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "QualityClassifier":
        """Train on a random sample of untruncated labelled documents to predict ``labels.quality``.

        The sample has at most ``sample_rows`` documents and ``sample_bytes`` of text. If there are
        no labelled documents, every score is 0.5.
        """
        text_bytes = octet_length(TEXT)
        sample = (
            sample_labelled_documents(docs, labels, "quality", sample_rows)
            .filter(text_bytes <= sample_bytes)
            .withColumn("bytes", F.sum(text_bytes).over(Window.orderBy("draw")))
            .filter(col("bytes") <= sample_bytes)
            .toArrow()
            .sort_by("draw")
        )
        network = ByteNetwork(settings)
        network.fit(sample[TEXT].combine_chunks(), sample["label"].to_numpy())
        return cls(network)

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, the probability of good quality, and the binary label ``predicted``.

        ``predicted`` is 1 when ``score >= threshold``. Rows are scored independently, without a
        shuffle. Null text is scored as an empty string.
        """
        network = self.network
        scored = annotate(
            docs, lambda batch: [network.probabilities(batch[TEXT])], "score double"
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
