"""Ready-to-run jobs over a data folder.

Every job takes ``(spark, data_dir, ...)`` where ``data_dir`` holds the input
tables as ``<name>.parquet`` (genotypes, vcf_lines, panel_lines,
scoring_requests, saved_centroids, saved_variant_lists,
regions_of_interest), and returns a DataFrame.  Keyword arguments carry the
parameters with their usual defaults.  Jobs that write stores or model
folders write below ``out_dir``, by default a fresh folder under the
session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from popstrat.functions.genotype import dosage as allele_dosage
from popstrat.operators import cohort as co
from popstrat.operators import features as fe
from popstrat.operators import summaries as su
from popstrat.plans import ancestry, artifacts, kmeans, linkage, redelivery, relatives, reports, resume, scoring, structure
from popstrat.plans.training import cohort_completeness, cohort_long_features, cohort_variant_lists, train, variant_lists
from popstrat.schemas import KEY
from popstrat.session import bounded_broadcast, files_state, scratch_dir
from popstrat.sources import panel as pn
from popstrat.sources import lookup, store, text, vcf, vcf_files, versions
from popstrat.streaming import scoring as stream_scoring
from popstrat.streaming import vcf_ingest
from popstrat.tables import read_table, table_path

COHORT_PANEL = "cohort_all.panel"
COHORT_POPULATIONS = ("KEL", "TAB")
DEFAULT_MODEL = "km2-kel-tab-v1"


# ---------------------------------------------------------------- inputs


def genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.read_genotypes(spark, table_path(data_dir, "genotypes"))


def panel(spark: SparkSession, data_dir: str, file_name: str = COHORT_PANEL) -> DataFrame:
    return pn.read_panel(read_table(spark, data_dir, "panel_lines"), file_name)


def cohort(
    spark: SparkSession,
    data_dir: str,
    populations: Iterable[str] = COHORT_POPULATIONS,
    file_name: str = COHORT_PANEL,
) -> DataFrame:
    chosen = pn.filter_panel(panel(spark, data_dir, file_name), populations)
    return co.select_cohort(genotypes(spark, data_dir), chosen)


def _panel_first_fields(spark: SparkSession, data_dir: str, file_name: str) -> list[str]:
    """First field of each line of a (small, fixed) panel file."""
    lines = read_table(spark, data_dir, "panel_lines").where(F.col("file_name") == file_name)
    ids = lines.select(F.get(pn.line_fields(), 0).alias("s")).where(F.col("s").isNotNull()).distinct()
    return [r.s for r in ids.collect()]


# ---------------------------------------------------------------- store and ingest


def filter_region(spark, data_dir, lo: int = 30000, hi: int = 120000, contig: str | None = None):
    """Genotype rows wholly inside [lo, hi], on one contig or all."""
    return store.filter_region(genotypes(spark, data_dir), lo, hi, contig)


def filter_samples(spark, data_dir, sample_ids: Iterable[str] | None = None):
    """Genotype rows of named samples (default: the pilot panel's samples)."""
    if sample_ids is None:
        sample_ids = _panel_first_fields(spark, data_dir, "pilot_small.panel")
    return co.filter_samples(genotypes(spark, data_dir), sample_ids)


def scan_cohort_region(spark, data_dir, sample_ids: Iterable[str] | None = None, contig: str = "6", lo: int = 30000, hi: int = 730000):
    """Rows of a sample set on one contig inside a range, all pushed to the scan."""
    if sample_ids is None:
        sample_ids = _panel_first_fields(spark, data_dir, "cohort_kel_tab.panel")
    return co.scan_cohort_region(genotypes(spark, data_dir), sample_ids, contig, lo, hi)


def read_genotypes(spark, data_dir, contigs: Iterable[str] | None = None):
    """The store scanned with its declared schema, optionally some contigs."""
    return store.read_genotypes(spark, table_path(data_dir, "genotypes"), contigs)


def write_genotypes(spark, data_dir, out_dir: str | None = None):
    """Write the genotypes to a contig-partitioned store and read it back."""
    out = out_dir or scratch_dir(spark, "store")
    store.write_genotypes(genotypes(spark, data_dir), out)
    return store.read_genotypes(spark, out)


def extract_region(spark, data_dir, lo: int = 30000, hi: int = 730000, contig: str | None = None, out_dir: str | None = None):
    """Copy the rows of a coordinate range into a new store and read it back."""
    out = out_dir or scratch_dir(spark, "region")
    return store.extract_region(spark, table_path(data_dir, "genotypes"), out, lo, hi, contig)


def extract_regions_batch(spark, data_dir, out_dir: str | None = None):
    """Extract every region of interest into its own store in one pass.

    Each region gets a complete store in ``region_id=<id>``, also one without
    rows.  The list of regions is short and fixed.
    """
    out = out_dir or scratch_dir(spark, "regions")
    regions = read_table(spark, data_dir, "regions_of_interest")
    tagged = su.region_rows(genotypes(spark, data_dir), regions)
    (
        tagged.hint("rebalance", "region_id", "contig")
        .sortWithinPartitions("region_id", *KEY)
        .write.mode("errorifexists")
        .partitionBy("region_id", "contig")
        .parquet(out)
    )
    for r in regions.select("region_id").distinct().collect():
        store.mark_complete(spark, f"{out}/region_id={r.region_id}")
    written = spark.read.schema(tagged.schema).parquet(out)
    return written.select("region_id", "sample_id", *KEY, "alt", "alleles")


def read_vcf(spark, data_dir):
    """Site rows of every distinct delivery with nested calls."""
    return vcf.read_vcf(read_table(spark, data_dir, "vcf_lines"))


def explode_genotypes(spark, data_dir):
    """One genotype row per site, ALT and call of every distinct delivery."""
    return vcf.explode_sites(vcf.read_vcf(read_table(spark, data_dir, "vcf_lines")))


def convert_vcf_store(spark, data_dir, out_dir: str | None = None):
    """Convert the latest delivery of every VCF file into a new store."""
    out = out_dir or scratch_dir(spark, "converted")
    return store.convert_vcf_store(
        read_table(spark, data_dir, "vcf_lines"), f"{out}/store", quarantine_path=f"{out}/quarantine"
    )


def load_or_convert(spark, data_dir, store_path: str | None = None):
    """Reuse the genotype store when complete, else convert the VCF lines into it."""
    path = store_path or table_path(data_dir, "genotypes")
    return store.load_or_convert(spark, path, table_path(data_dir, "vcf_lines"))


def upsert_vcf_deliveries(spark, data_dir, out_dir: str | None = None):
    """Merge all deliveries into the store, newest call per (sample, variant, ALT)."""
    out = out_dir or scratch_dir(spark, "merged")
    return store.upsert_with_quarantine(
        spark,
        table_path(data_dir, "genotypes"),
        read_table(spark, data_dir, "vcf_lines"),
        f"{out}/store",
        f"{out}/quarantine",
    )


def _finished_store(spark, rows, store_path: str | None):
    """Write the rows of converted deliveries as a store that every other job can open, and read it back."""
    path = store_path or scratch_dir(spark, "store")
    store.write_ordered_genotypes(rows, path)
    return store.read_genotypes(spark, path)


def resume_conversion(
    spark, data_dir, out_dir: str | None = None, max_deliveries: int | None = None, store_path: str | None = None
):
    """Convert pending deliveries (restartable in ``out_dir``), write all of them to a new store and return it."""
    root = out_dir or scratch_dir(spark, "resumable")
    lines = read_table(spark, data_dir, "vcf_lines")
    while resume.convert_pending(lines, root, max_deliveries) > 0:
        if max_deliveries is None:
            break
    return _finished_store(spark, resume.converted_store(spark, root, lines), store_path)


def stream_vcf_ingest(spark, data_dir, out_dir: str | None = None, store_path: str | None = None):
    """Stream the VCF lines in (restartable in ``out_dir``), write what counts to a new store and return it."""
    root = out_dir or scratch_dir(spark, "ingest")
    vcf_ingest.run_ingest(spark, table_path(data_dir, "vcf_lines"), root)
    return _finished_store(spark, vcf_ingest.ingested_store(spark, root), store_path)


def latest_deliveries(spark, data_dir):
    """The delivery of each VCF file that counts, and delivery counts."""
    return vcf.latest_deliveries(read_table(spark, data_dir, "vcf_lines")).select(
        "file_name", "latest_delivery_id", "delivered_at", "n_deliveries", "n_lines", "has_header"
    )


def vcf_record_quarantine(spark, data_dir):
    """VCF record lines that conversion rejects, with the reason."""
    return vcf.record_quarantine(read_table(spark, data_dir, "vcf_lines"))


def allele_count_check(spark, data_dir):
    """Records whose INFO AC disagrees with the ALT counts in their calls."""
    return vcf.allele_count_check(read_table(spark, data_dir, "vcf_lines"))


def export_vcf(spark, data_dir, out_dir: str | None = None):
    """Write the store as VCF files, one per contig, and return their lines from the header on."""
    files = vcf_files.export_vcf(genotypes(spark, data_dir), out_dir or scratch_dir(spark, "exported"))
    return vcf_files.exported_lines(text.numbered_lines(spark, files))


def sample_lookup_store(spark, data_dir, out_dir: str | None = None):
    """Rewrite the store so that one sample is found without scanning all, and read it back."""
    out = out_dir or scratch_dir(spark, "lookup-store")
    lookup.write_lookup_store(genotypes(spark, data_dir), out)
    return store.read_genotypes(spark, out)


def store_versions(spark, data_dir, out_dir: str | None = None):
    """Merge the VCF deliveries one by one into a store that keeps each version; rows per version and contig."""
    versioned = versions.VersionedStore(spark, out_dir or scratch_dir(spark, "versions"))
    lines = read_table(spark, data_dir, "vcf_lines")
    return versions.versions_of_deliveries(versioned, genotypes(spark, data_dir), lines, scratch_dir(spark, "delivered"))


def redelivery_changes(spark, data_dir, out_dir: str | None = None):
    """How many calls of each sample a re-delivered file changed; the changed calls are written to ``changed_calls``."""
    out = out_dir or scratch_dir(spark, "redelivered")
    return redelivery.changed_calls(read_table(spark, data_dir, "vcf_lines"), f"{out}/changed_calls")


def slice_vcf_files(
    spark, vcf_paths: str | list[str], first: int = 1200001, last: int = 1700000, contig: str | None = None, out_dir: str | None = None
):
    """Cut a range of positions out of VCF files, plain or compressed, into new VCF files."""
    return vcf_files.slice_vcf(spark, vcf_paths, out_dir or scratch_dir(spark, "sliced"), first, last, contig)


def genotype_dedup(spark, data_dir, out_dir: str | None = None):
    """Rewrite the store without exact repeats; disagreeing repeats go to a report."""
    out = out_dir or scratch_dir(spark, "dedup")
    g = genotypes(spark, data_dir)
    store.write_genotypes(su.genotype_dedup(g), f"{out}/store")
    su.duplicate_calls(g).where("conflicting").write.mode("errorifexists").parquet(f"{out}/conflicts")
    return store.read_genotypes(spark, f"{out}/store")


# ---------------------------------------------------------------- panel


def read_panel(spark, data_dir, file_name: str = COHORT_PANEL):
    """One row per sample of a panel file."""
    return panel(spark, data_dir, file_name)


def filter_panel(spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS, file_name: str = COHORT_PANEL):
    """Panel samples of the chosen populations."""
    return pn.filter_panel(panel(spark, data_dir, file_name), populations).select("sample_id", "population")


def panel_quarantine(spark, data_dir):
    """Panel lines set aside by the loader, with the reason."""
    return pn.panel_quarantine(read_table(spark, data_dir, "panel_lines"))


def population_sizes(spark, data_dir, file_name: str = COHORT_PANEL):
    """Panel samples per population and how many have genotype rows."""
    return su.population_sizes(panel(spark, data_dir, file_name), genotypes(spark, data_dir))


# ---------------------------------------------------------------- cohort


def select_cohort(spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS):
    """Genotype rows of the panel samples in the chosen populations."""
    return cohort(spark, data_dir, populations)


def attach_population(spark, data_dir):
    """Every genotyped sample with its panel population (null when unlisted)."""
    samples = genotypes(spark, data_dir).select("sample_id").distinct()
    return co.attach_population(samples, panel(spark, data_dir))


def cohort_counts(spark, data_dir):
    """Cohort rows, distinct samples and distinct variants."""
    return co.cohort_counts(cohort(spark, data_dir))


def distinct_variants(spark, data_dir):
    """Cohort variants with their text identity."""
    return co.distinct_variants(cohort(spark, data_dir))


def variant_call_counts(spark, data_dir):
    """Cohort rows and samples per variant."""
    return co.variant_call_counts(cohort(spark, data_dir))


def incomplete_variants(spark, data_dir):
    """Cohort variants lacking exactly one row for some cohort sample."""
    return co.incomplete_variants(cohort(spark, data_dir))


def drop_variants(spark, data_dir):
    """Cohort rows at complete variants only."""
    return co.drop_variants(cohort(spark, data_dir))


def _model_centroids(spark, data_dir, model_id: str | None = None) -> DataFrame:
    c = read_table(spark, data_dir, "saved_centroids")
    return c.where(F.col("model_id") == model_id) if model_id is not None else c


def keep_variants(spark, data_dir, model_id: str = DEFAULT_MODEL):
    """Genotype rows at the variants a saved model was trained on."""
    keys = _model_centroids(spark, data_dir, model_id).select(*KEY)
    return co.keep_variants(genotypes(spark, data_dir), keys)


def sample_vectors(spark, data_dir, no_call: str = "count"):
    """Dense dosage vectors of the cohort over its complete variants."""
    return fe.sample_vectors(cohort(spark, data_dir), no_call)


def sample_vectors_nocall_missing(spark, data_dir):
    """Vectors with no-calls as missing: variants with a no-call are dropped."""
    return fe.sample_vectors(cohort(spark, data_dir), no_call="missing")


# ---------------------------------------------------------------- per-row and per-variant


def dosage(spark, data_dir):
    return su.allele_dosage(genotypes(spark, data_dir))


def variant_id(spark, data_dir):
    return su.variant_ids(genotypes(spark, data_dir))


def variant_hash(spark, data_dir):
    return su.variant_hashes(genotypes(spark, data_dir))


def variant_hash_collisions(spark, data_dir):
    return su.variant_hash_collisions(genotypes(spark, data_dir))


def resolve_variant_hashes(spark, data_dir):
    return su.resolve_variant_hashes(read_table(spark, data_dir, "saved_variant_lists"), genotypes(spark, data_dir))


def kept_variants(spark, data_dir):
    return su.kept_variant_hashes(read_table(spark, data_dir, "saved_variant_lists"))


def sample_call_summary(spark, data_dir):
    return su.sample_call_summary(genotypes(spark, data_dir))


def variant_missingness(spark, data_dir):
    return su.variant_missingness(genotypes(spark, data_dir))


def population_allele_frequency(spark, data_dir):
    return su.population_allele_frequency(genotypes(spark, data_dir), panel(spark, data_dir))


def contig_summary(spark, data_dir):
    return su.contig_summary(genotypes(spark, data_dir))


def duplicate_calls(spark, data_dir):
    return su.duplicate_calls(genotypes(spark, data_dir))


def multiallelic_sites(spark, data_dir):
    return su.multiallelic_sites(genotypes(spark, data_dir))


def region_variant_counts(spark, data_dir):
    return su.region_variant_counts(genotypes(spark, data_dir), read_table(spark, data_dir, "regions_of_interest"))


def approx_cohort_counts(spark, data_dir):
    return su.approx_cohort_counts(cohort(spark, data_dir))


def approx_distinct_variants_by_contig(spark, data_dir):
    return su.approx_distinct_by_contig(genotypes(spark, data_dir))


def approx_missingness_quantiles(spark, data_dir):
    return su.approx_missingness_quantiles(genotypes(spark, data_dir), panel(spark, data_dir))


# ---------------------------------------------------------------- training


_TRAINED: dict[tuple, str] = {}


def stratify(
    spark,
    data_dir,
    populations: Iterable[str] = COHORT_POPULATIONS,
    k: int = 2,
    max_iter: int = 10,
    seed: int = 42,
    no_call: str = "count",
    out_dir: str | None = None,
    store_path: str | None = None,
):
    """End-to-end training: store (converted when absent), lists, model, predictions.

    Writes variant_lists, centroids, mapping, params and predictions under
    the model folder and returns the predictions read back.
    """
    model_dir = train_to_folder(spark, data_dir, populations, k, max_iter, seed, no_call, out_dir, store_path)
    return artifacts.load_predictions(spark, model_dir)


def train_to_folder(
    spark,
    data_dir,
    populations: Iterable[str] = COHORT_POPULATIONS,
    k: int = 2,
    max_iter: int = 10,
    seed: int = 42,
    no_call: str = "count",
    out_dir: str | None = None,
    store_path: str | None = None,
) -> str:
    """Run the training job once per session and state of the inputs; return its model folder."""
    pops = tuple(populations)
    inputs = [table_path(data_dir, t) for t in ("genotypes", "panel_lines", "vcf_lines")] + [store_path] * bool(store_path)
    state = tuple(files_state(spark, path) for path in inputs)
    key = (spark.sparkContext.applicationId, data_dir, pops, k, max_iter, seed, no_call, store_path, state)
    if out_dir is None and key in _TRAINED:
        return _TRAINED[key]
    model_dir = out_dir or scratch_dir(spark, "model")
    _save_training(load_or_convert(spark, data_dir, store_path), panel(spark, data_dir), pops, k, max_iter, seed, no_call, model_dir)
    if out_dir is None:
        _TRAINED[key] = model_dir
    return model_dir


def _save_training(g: DataFrame, pnl: DataFrame, pops, k: int, max_iter: int, seed: int, no_call: str, model_dir: str) -> None:
    """Train on the panel's samples of some populations and save everything to the model folder."""
    chosen = pn.filter_panel(pnl, pops)
    coh = co.select_cohort(g, chosen).select("sample_id", *KEY, "alleles").persist(StorageLevel.MEMORY_AND_DISK)
    # The variant lists come first and stay saved even when no variant is
    # complete and the fit below refuses to run; the fit reuses the same
    # completeness table.
    try:
        complete = cohort_completeness(coh, no_call)
        artifacts.save_variant_lists(variant_lists(complete[0]), model_dir)
        model = train(coh, pnl, k=k, max_iter=max_iter, seed=seed, no_call=no_call, completeness=complete)
        artifacts.save_model(model, model_dir)
        artifacts.save_predictions(model.predictions, model_dir)
    finally:
        coh.unpersist()


def stratify_files(
    spark,
    vcf_paths: str | list[str],
    panel_path: str,
    populations: Iterable[str] = COHORT_POPULATIONS,
    k: int = 2,
    max_iter: int = 10,
    seed: int = 42,
    no_call: str = "count",
    out_dir: str | None = None,
):
    """``stratify`` from VCF and panel text files, plain or compressed.

    Writes the genotype store, rejected lines, the names of files without a #CHROM
    line and the model folder to ``genotypes``, ``quarantine``, ``files_set_aside``
    and ``model`` below ``out_dir``.  Returns the predictions, each with the number
    of variants that the model rests on.
    """
    out = out_dir or scratch_dir(spark, "stratified")
    lines = vcf.lines_of_files(spark, vcf_paths)
    vcf.files_without_header(lines).write.parquet(f"{out}/files_set_aside")
    g = store.convert_vcf_store(lines, f"{out}/genotypes", quarantine_path=f"{out}/quarantine")
    _save_training(g, pn.read_panel_file(spark, panel_path), tuple(populations), k, max_iter, seed, no_call, f"{out}/model")
    n_variants = artifacts.load_centroids(spark, f"{out}/model").select("feature_index").distinct().count()
    return artifacts.load_predictions(spark, f"{out}/model").withColumn("n_variants", F.lit(n_variants).cast("long"))


def variant_lists_roundtrip(spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS, out_dir: str | None = None):
    """Save the cohort's variant lists as training does and resolve their hashes against the whole store."""
    model_dir = out_dir or scratch_dir(spark, "model")
    artifacts.save_variant_lists(cohort_variant_lists(cohort(spark, data_dir, populations)), model_dir)
    hashes = artifacts.load_variant_lists(spark, model_dir).select(F.lit("").alias("model_id"), "list_name", "variant_hash")
    return su.resolve_variant_hashes(hashes, genotypes(spark, data_dir)).drop("model_id")


def save_variant_lists(spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS, out_dir: str | None = None):
    """Save the cohort's all-variants and missing-variants lists and read them back."""
    model_dir = out_dir or scratch_dir(spark, "model")
    lists = cohort_variant_lists(cohort(spark, data_dir, populations))
    return artifacts.save_variant_lists(lists, model_dir).select("list_name", *KEY, "variant_id", "variant_hash")


def save_model(spark, data_dir):
    """The training run's centroids with variant keys, read back."""
    return artifacts.load_centroids(spark, train_to_folder(spark, data_dir))


def train_kmeans(spark, data_dir):
    """Centroids per cluster and kept variant of the default training run."""
    return save_model(spark, data_dir)


def save_predictions(spark, data_dir):
    return artifacts.load_predictions(spark, train_to_folder(spark, data_dir))


def assign_clusters(spark, data_dir):
    """Nearest centroid of every training sample, with its population."""
    return save_predictions(spark, data_dir)


def _trained(spark, data_dir, k: int, model_dir: str | None) -> tuple[DataFrame, int]:
    """Predictions of a saved model, or of one trained with k clusters, and the model's own k."""
    model_dir = model_dir or train_to_folder(spark, data_dir, k=k)
    return artifacts.load_predictions(spark, model_dir), int(artifacts.load_params(spark, model_dir)["k"])


def cluster_report(spark, data_dir, k: int = 2, model_dir: str | None = None):
    return reports.cluster_report(*_trained(spark, data_dir, k, model_dir))


def confusion_matrix(spark, data_dir, k: int = 2, model_dir: str | None = None):
    return reports.confusion_matrix(*_trained(spark, data_dir, k, model_dir))


def dominant_cluster(spark, data_dir, k: int = 2, model_dir: str | None = None):
    return reports.dominant_cluster(reports.confusion_matrix(*_trained(spark, data_dir, k, model_dir)))


def preview_predictions(spark, data_dir, n: int = 10):
    return reports.preview_predictions(save_predictions(spark, data_dir), n)


def cluster_purity(spark, data_dir):
    return reports.cluster_purity(save_predictions(spark, data_dir))


def kmeans_fixed_start(spark, data_dir, k: int = 2, max_iter: int = 10):
    """Fully determined k-means: centre j starts at the (j+1)-th smallest sample."""
    feats, _, _, _ = cohort_long_features(cohort(spark, data_dir))
    fit = kmeans.fit(feats, k, max_iter=max_iter, init="first")
    return fit.assignment.select("sample_id", "cluster", "sq_distance")


def kmeans_cost_sweep_fixed_start(spark, data_dir, ks: Iterable[int] = (2, 3, 4, 5, 6), max_iter: int = 10):
    """Cost for each k from fixed starting centres, the first k samples, so that it never varies."""
    return structure.cost_by_k(cohort(spark, data_dir), list(ks), max_iter)


def kmeans_cost_sweep(spark, data_dir, ks: Iterable[int] = (2, 3, 4, 5, 6), max_iter: int = 10, seed: int = 42):
    """Cost of a fit for each k, all fitted together as groups of one job."""
    ks = list(ks)
    feats, _, _, _ = cohort_long_features(cohort(spark, data_dir))
    kdf = spark.createDataFrame([(k,) for k in ks], "k int")
    replicated = feats.drop("grp").select(
        F.explode(F.array(*[F.lit(k) for k in ks])).alias("grp"), "sample_id", "feature_index", "dosage"
    )
    fit = kmeans.fit(replicated, kdf.select(F.col("k").alias("grp"), "k"), max_iter=max_iter, seed=seed)
    return fit.summary.select(F.col("k").cast("int").alias("k"), "cost", "n_nonempty")


def cluster_super_populations(spark, data_dir, max_iter: int = 10, seed: int = 42):
    """Cluster every panel sample with k = number of super-populations."""
    pnl = panel(spark, data_dir)
    k = int(pnl.agg(F.count_distinct("super_population")).first()[0])
    coh = co.select_cohort(genotypes(spark, data_dir), pnl)
    feats, _, _, _ = cohort_long_features(coh)
    fit = kmeans.fit(feats, k, max_iter=max_iter, seed=seed)
    _, preds, _ = kmeans.renumbered(fit)
    supers = bounded_broadcast(pnl.select("sample_id", "super_population"))
    return preds.join(supers, "sample_id", "left").select("sample_id", "cluster", "super_population")


def all_pairs_separation(spark, data_dir, max_iter: int = 10, seed: int = 42):
    """For every pair of panel populations, a k = 2 fit and how well it separates them.

    Completeness is judged per pair from per-(population, variant) counts,
    so raw rows are never grouped per pair; only rows at a pair's complete
    variants are replicated into that pair's features, and all pairs are
    fitted together as groups of one k-means job.  Columns population_a,
    population_b, n_a, n_b, accuracy (share of samples in their
    population's cluster under the better of the two matchings) and purity
    (share in their cluster's majority population), both null for a pair
    without a complete variant.
    """
    pnl = panel(spark, data_dir)
    pops = pnl.select("population").distinct()
    pairs = bounded_broadcast(
        pops.alias("a")
        .join(pops.alias("b"), F.col("a.population") < F.col("b.population"))
        .select(
            F.concat_ws("|", "a.population", "b.population").alias("grp"),
            F.col("a.population").alias("pa"),
            F.col("b.population").alias("pb"),
        )
    )
    # Population pairs and their sizes are bounded by the panel's populations.
    pop_pairs = pairs.select("grp", F.col("pa").alias("population")).unionByName(
        pairs.select("grp", F.col("pb").alias("population"))
    )
    pops_of = bounded_broadcast(pnl.select("sample_id", "population"))
    rows = genotypes(spark, data_dir).select("sample_id", *KEY, "alleles").join(pops_of, "sample_id")
    per_pop = rows.groupBy("population", *KEY).agg(
        F.count("*").alias("n_calls"), F.count_distinct("sample_id").alias("n_samples")
    )
    pop_size = rows.groupBy("population").agg(F.count_distinct("sample_id").alias("n_pop"))
    pair_size = pop_pairs.join(pop_size, "population").groupBy("grp").agg(F.sum("n_pop").alias("n_cohort"))
    per_pair = (
        per_pop.join(F.broadcast(pop_pairs), "population")
        .groupBy("grp", *KEY)
        .agg(F.sum("n_calls").alias("n_calls"), F.sum("n_samples").alias("n_samples"))
        .join(F.broadcast(pair_size), "grp")
    )
    kept = per_pair.where(
        (F.col("n_calls") == F.col("n_cohort")) & (F.col("n_samples") == F.col("n_cohort"))
    ).select("grp", *KEY)
    numbered = fe.number_keys(kept.select(*KEY).distinct())
    membership = pops_of.join(F.broadcast(pop_pairs), "population")
    feats = (
        rows.join(F.broadcast(pop_pairs), "population")
        .join(kept, ["grp", *KEY])
        .join(numbered, KEY)
        .select("grp", "sample_id", "feature_index", allele_dosage("alleles").alias("dosage"))
    )
    fit = kmeans.fit(feats, 2, max_iter=max_iter, seed=seed)
    _, preds, _ = kmeans.renumbered(fit)
    labelled = preds.join(bounded_broadcast(membership.select("grp", "sample_id", "population")), ["grp", "sample_id"])
    # A pair without a complete variant has no fit, but its row stays.
    measured = reports.separation(labelled).select("population_a", "population_b", "accuracy", "purity")
    size_of = lambda side, n: pop_size.select(F.col("population").alias(side), F.col("n_pop").alias(n))
    return (
        pairs.select(F.col("pa").alias("population_a"), F.col("pb").alias("population_b"))
        .join(size_of("population_a", "n_a"), "population_a", "left")
        .join(size_of("population_b", "n_b"), "population_b", "left")
        .join(measured, ["population_a", "population_b"], "left")
        .select(
            "population_a",
            "population_b",
            F.coalesce("n_a", F.lit(0)).alias("n_a"),
            F.coalesce("n_b", F.lit(0)).alias("n_b"),
            "accuracy",
            "purity",
        )
    )


def region_separation(spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS, max_iter: int = 10):
    """How well the variants of each region of interest alone separate two populations."""
    chosen = pn.filter_panel(panel(spark, data_dir), populations)
    regions = read_table(spark, data_dir, "regions_of_interest")
    return structure.region_separation(genotypes(spark, data_dir), chosen, regions, max_iter)


def seed_stability(spark, data_dir, n_starts: int = 5, k: int = 2, max_iter: int = 10, seed: int = 42):
    """How repeatable the training clusters are across k-means++ starts.

    The default cohort is fitted ``n_starts`` times, each start a group of
    one k-means job with its own seeded draw of initial centres.  One row
    per start: start, cost, n_nonempty and agreement, the share of samples
    whose cluster (numbered by smallest sample_id) equals their cluster in
    start 0.
    """
    feats, _, _, _ = cohort_long_features(cohort(spark, data_dir))
    starts = feats.drop("grp").select(
        F.explode(F.sequence(F.lit(0), F.lit(n_starts - 1))).alias("grp"), "sample_id", "feature_index", "dosage"
    )
    fit = kmeans.fit(starts, k, max_iter=max_iter, seed=seed)
    _, preds, _ = kmeans.renumbered(fit)
    first = preds.where(F.col("grp") == 0).select("sample_id", F.col("cluster").alias("first_cluster"))
    agreement = (
        preds.join(bounded_broadcast(first), "sample_id")
        .groupBy("grp")
        .agg(F.avg((F.col("cluster") == F.col("first_cluster")).cast("double")).alias("agreement"))
    )
    return fit.summary.join(agreement, "grp").select(
        F.col("grp").cast("int").alias("start"), "cost", "n_nonempty", "agreement"
    )


# ---------------------------------------------------------------- population structure


def genotype_pca(spark, data_dir, file_name: str = COHORT_PANEL):
    """Every panel sample on the three main axes of genetic variation."""
    return structure.genotype_pca(genotypes(spark, data_dir), panel(spark, data_dir, file_name))


def population_fst(spark, data_dir, file_name: str = COHORT_PANEL):
    """Genetic distance of every pair of panel populations."""
    return structure.population_fst(genotypes(spark, data_dir), panel(spark, data_dir, file_name))


def population_crossval(
    spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS, folds: int = 5, k: int = 2, max_iter: int = 10
):
    """The population that clusters of other people give each cohort sample."""
    chosen = pn.filter_panel(panel(spark, data_dir), populations)
    return structure.population_crossval(genotypes(spark, data_dir), chosen, folds, k, max_iter)


def ancestry_shares(spark, data_dir, file_name: str = COHORT_PANEL):
    """Shares of the super-populations in the ancestry of every genotyped person."""
    return ancestry.ancestry_shares(genotypes(spark, data_dir), panel(spark, data_dir, file_name))


def independent_variants(
    spark, data_dir, populations: Iterable[str] = COHORT_POPULATIONS, window: int = 1_000_000, max_r2: str = "0.2"
):
    """Variants of the cohort, and whether each adds to what the selected ones close before it tell."""
    return linkage.independent_variants(cohort(spark, data_dir, populations), window, max_r2)


def kinship(spark, data_dir):
    """How closely every two genotyped people are related, to find relatives and people sampled twice."""
    return relatives.kinship(genotypes(spark, data_dir))


def impute_missing_calls(spark, data_dir, neighbours: int = 10, out_dir: str | None = None):
    """Dosages that people lack, filled in from the people most like them and written with the known ones."""
    return relatives.impute_missing_calls(genotypes(spark, data_dir), out_dir or scratch_dir(spark, "imputed"), neighbours)


# ---------------------------------------------------------------- scoring


def score_samples(spark, data_dir, model_id: str = DEFAULT_MODEL, sample_ids: Iterable[str] | None = None):
    """Place samples with a saved model, refusing incomplete or repeated ones."""
    return scoring.score_samples(
        genotypes(spark, data_dir), _model_centroids(spark, data_dir), panel(spark, data_dir), model_id, sample_ids
    )


def sample_coverage(spark, data_dir, model_id: str = DEFAULT_MODEL):
    """Per genotyped sample, how many model variants it covers and its status."""
    g = genotypes(spark, data_dir)
    cents = _model_centroids(spark, data_dir, model_id)
    pairs = scoring.one_model_pairs(g.select("sample_id").distinct(), model_id)
    cov = scoring.coverage(g, cents, pairs)
    return cov.select("sample_id", "n_rows", "n_variants", "width", "status")


def centroid_distances(spark, data_dir, model_id: str = DEFAULT_MODEL):
    return scoring.centroid_distances(genotypes(spark, data_dir), _model_centroids(spark, data_dir), model_id)


def model_alignment_check(spark, data_dir):
    return su.model_alignment_check(read_table(spark, data_dir, "saved_centroids"), genotypes(spark, data_dir))


def request_dedup(spark, data_dir):
    return scoring.dedup_requests(read_table(spark, data_dir, "scoring_requests"))


def score_requests_batch(spark, data_dir):
    """Answer every scoring request once, in one batch."""
    return scoring.score_requests(
        read_table(spark, data_dir, "scoring_requests"),
        genotypes(spark, data_dir),
        read_table(spark, data_dir, "saved_centroids"),
    )


def score_requests_by_model(spark, data_dir):
    """How many requests each model got on each day (UTC), and which shares were placed or refused."""
    return scoring.requests_by_model(score_requests_batch(spark, data_dir), request_dedup(spark, data_dir))


def stream_scoring_requests(spark, data_dir, out_dir: str | None = None):
    """Answer the request feed as a stream (restartable) and return all answers."""
    root = out_dir or scratch_dir(spark, "answers")
    stream_scoring.run_scoring(
        spark,
        table_path(data_dir, "scoring_requests"),
        genotypes(spark, data_dir),
        read_table(spark, data_dir, "saved_centroids"),
        root,
    )
    return stream_scoring.answered(spark, root)


