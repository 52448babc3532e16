"""Per-ledger k-means clustering and silhouette scoring, for any number of ledgers of any size.

MLlib fits one model per job and computes silhouettes from squared distances, which suits neither
millions of small models nor the plain Euclidean score used here.

Oversized ledgers are processed in the JVM except for centroid initialization: `points`, `cells`,
`lloyd` and `silhouette` use joins and aggregations over typed tables. A regular ledger is
aggregated into a single row and fitted with the lightweight routines in `kernels`.
"""

from pennytrail.operators.clustering.kmeans import (
    AUTO_K,
    KMeans,
    Segmentation,
    with_chosen_k,
)
from pennytrail.operators.clustering.lloyd import refine_centroids
from pennytrail.operators.clustering.silhouette import silhouette_by_label

__all__ = [
    "AUTO_K",
    "KMeans",
    "Segmentation",
    "refine_centroids",
    "silhouette_by_label",
    "with_chosen_k",
]
