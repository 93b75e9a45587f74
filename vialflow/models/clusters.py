"""Patient clustering by reported symptoms."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, size

from vialflow.operators.joins import lookup
from vialflow.operators.safety.reports import build_symptom_profiles
from vialflow.runtime import stage
from vialflow.sources.tables import Source, open_tables


def symptom_profile_clusters(
    spark: SparkSession, source: Source, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster patients with k-means on the set of catalogued symptoms they have ever reported.

    Profiles are deduplicated and weighted by patient count, so the model is fitted on far fewer
    rows than there are patients and identical profiles always share a cluster.

    Returns ``patient_id, symptom_count, cluster_id``.
    """
    patients = stage(build_symptom_profiles(open_tables(spark, source)))
    profiles = stage(patients.groupBy("symptoms").agg(count("*").alias("patients")))
    if profiles.isEmpty():
        assignments = profiles.withColumn("cluster_id", lit(0))
    else:
        vectorizer = CountVectorizer(
            inputCol="symptoms", outputCol="features", binary=True
        )
        vectors = vectorizer.fit(profiles).transform(profiles)
        kmeans = KMeans(
            k=clusters, weightCol="patients", predictionCol="cluster_id", seed=seed
        )
        assignments = kmeans.fit(vectors).transform(vectors)
    return lookup(
        patients, assignments.select("symptoms", "cluster_id"), "symptoms"
    ).select("patient_id", size("symptoms").alias("symptom_count"), "cluster_id")
