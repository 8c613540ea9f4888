"""One function per job, each taking ``(spark, input_dir)``.

``input_dir`` is a folder holding the raw input tables as Parquet
(``messages``, ``campaigns``, ``first_purchases``, ``shop_events``,
``friends`` and ``bench_runs``).  Each function reads them with declared
schemas, builds whatever intermediate tables the job needs as lazy
DataFrames, and returns the job's result as a DataFrame.  Jobs that write
tables put them in a new folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions import clean_price_decimal, decode_client_id, user_id_of
from clicktrail.operators.dedup import mark_repeats
from clicktrail.operators.sets import union_all
from clicktrail.plans import (
    attribution,
    audits,
    baskets,
    buyers,
    conversion,
    documents,
    exposure,
    friends,
    graph,
    graph_import,
    loading,
    messaging,
    normalize,
    pipelines,
    products,
    propensity,
    reconcile,
    reports,
)
from clicktrail.session import fresh_dir, stored
from clicktrail.sources.raw import ORDER, RawInputs, read_raw, read_raw_csv_inputs, read_raw_inputs
from clicktrail.streaming import jobs as stream_jobs


class Tables:
    """Lazily built normalised tables over one input folder.

    With ``reuse`` the tables that several outputs of one job read (typed
    messages and events with their file positions, and the devices) are
    written once as Parquet to the shared folder, so a
    multi-output job parses the raw text once and lost executors recompute
    nothing before that point.
    """

    def __init__(
        self, spark: SparkSession, root: str, reuse: bool = False, dense: bool = False, raw: RawInputs | None = None
    ):
        self.spark = spark
        self.root = root
        self.reuse = reuse
        self.raw: RawInputs = raw or read_raw_inputs(spark, root, dense)
        self._kept: dict[str, DataFrame] = {}

    def _shared(self, name: str, build) -> DataFrame:
        if not self.reuse:
            return build()
        if name not in self._kept:
            self._kept[name] = stored(build(), name)
        return self._kept[name]

    def typed_messages(self) -> DataFrame:
        """Typed messages carrying ``src_ord``."""
        return self._shared("messages", lambda: normalize.build_messages(self.raw.messages, keep_order=True))

    def typed_events(self) -> DataFrame:
        """Typed shop events carrying ``src_ord``."""
        return self._shared("events", lambda: normalize.build_events(self.raw.shop_events, keep_order=True))

    def users(self) -> DataFrame:
        return normalize.build_users(self.raw.messages, self.raw.first_purchases)

    def user_devices(self) -> DataFrame:
        return self._shared(
            "devices", lambda: normalize.build_user_devices(self.raw.messages, self.raw.first_purchases)
        )

    def user_friends(self) -> DataFrame:
        return normalize.build_user_friends(self.raw.friends)

    def categories(self) -> DataFrame:
        return normalize.build_categories(self.raw.shop_events)

    def products(self) -> DataFrame:
        return normalize.build_products(self.raw.shop_events)

    def events(self) -> DataFrame:
        if self.reuse:
            return self.typed_events().drop(ORDER)
        return normalize.build_events(self.raw.shop_events)

    def events_once(self) -> DataFrame:
        """Typed events for an output that reads them once: not stored for it, but read back if they are."""
        return self.events() if "events" in self._kept else normalize.build_events(self.raw.shop_events)

    def campaigns(self) -> DataFrame:
        return normalize.build_campaigns(self.raw.campaigns)

    def messages(self) -> DataFrame:
        if self.reuse:
            return self.typed_messages().drop(ORDER)
        return normalize.build_messages(self.raw.messages)

    def bulk_campaign_attributes(self) -> DataFrame:
        return normalize.build_bulk_attributes(self.raw.campaigns)

    def campaign_subject_attributes(self) -> DataFrame:
        return normalize.build_subject_attributes(self.raw.campaigns)

    def all(self) -> dict[str, DataFrame]:
        """The ten normalised tables by name, parents before children."""
        return {
            "users": self.users(),
            "categories": self.categories(),
            "campaigns": self.campaigns(),
            "user_friends": self.user_friends(),
            "events": self.events(),
            "products": self.products(),
            "user_devices": self.user_devices(),
            "messages": self.messages(),
            "bulk_campaign_attributes": self.bulk_campaign_attributes(),
            "campaign_subject_attributes": self.campaign_subject_attributes(),
        }


# Normalisation ---------------------------------------------------------------


def build_users(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).users()


def build_user_devices(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).user_devices()


def build_user_friends(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).user_friends()


def build_categories(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).categories()


def build_products(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).products()


def build_events(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).events()


def build_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).campaigns()


def build_messages(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).messages()


def build_bulk_attributes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).bulk_campaign_attributes()


def build_subject_attributes(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).campaign_subject_attributes()


# Campaign conversion ---------------------------------------------------------


def campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return conversion.campaign_conversion(t.messages(), t.user_devices(), t.campaigns())


def approx_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return conversion.approx_campaign_reach(t.messages(), t.user_devices(), t.campaigns())


# Shop analytics --------------------------------------------------------------


def top_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return products.top_products(t.events(), t.user_devices(), t.products(), t.categories())


def product_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return products.product_event_counts(read_raw(spark, root, "shop_events", ordered=False))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root, "shop_events", ordered=False)
    t = Tables(spark, root)
    events = raw.select(
        "event_type",
        "category_id",
        "user_id",
        clean_price_decimal("price").alias("price"),
    )
    return products.category_revenue(events, t.categories())


def price_quantiles_by_category(spark: SparkSession, root: str) -> DataFrame:
    raw = read_raw(spark, root, "shop_events", ordered=False)
    events = raw.select(
        "event_type", "category_id", clean_price_decimal("price").alias("price")
    )
    return products.price_quantiles_by_category(events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    return products.session_summary(Tables(spark, root).events())


def related_products(spark: SparkSession, root: str) -> DataFrame:
    return baskets.related_products(read_raw(spark, root, "shop_events", ordered=False))


def recommend_products(spark: SparkSession, root: str) -> DataFrame:
    return baskets.recommend_products(Tables(spark, root).events())


def buyer_value_scores(spark: SparkSession, root: str) -> DataFrame:
    return buyers.buyer_value_scores(Tables(spark, root).events())


def buyer_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyers.buyer_retention(t.raw.first_purchases, t.events())


def abandoned_cart_audience(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return buyers.abandoned_cart_audience(t.events(), t.messages())


# Documents -------------------------------------------------------------------


class Collections:
    """Lazily built document collections over one input folder."""

    def __init__(self, tables: Tables):
        self.t = tables

    def users(self) -> DataFrame:
        return documents.user_documents(self.t.users(), self.t.user_friends(), self.t.user_devices())

    def products(self) -> DataFrame:
        return documents.product_documents(self.t.products(), self.t.categories())

    def events(self) -> DataFrame:
        return documents.event_documents(self.t.raw.shop_events)

    def campaigns(self) -> DataFrame:
        raw = self.t.raw.campaigns
        return documents.campaign_documents(
            normalize.campaign_rows(raw), normalize.bulk_attribute_rows(raw), normalize.subject_attribute_rows(raw)
        )

    def messages(self, keep_order: bool = False) -> DataFrame:
        typed = self.t.typed_messages()
        docs = documents.message_documents(typed)
        return docs if keep_order else docs.drop(ORDER)

    def all(self) -> dict[str, DataFrame]:
        return {
            "users": self.users(),
            "products": self.products(),
            "events": self.events(),
            "campaigns": self.campaigns(),
            "messages": self.messages(),
        }


def user_documents(spark: SparkSession, root: str) -> DataFrame:
    return Collections(Tables(spark, root)).users()


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    return Collections(Tables(spark, root)).products()


def event_documents(spark: SparkSession, root: str) -> DataFrame:
    return Collections(Tables(spark, root)).events()


def campaign_documents(spark: SparkSession, root: str) -> DataFrame:
    return Collections(Tables(spark, root)).campaigns()


def message_documents(spark: SparkSession, root: str) -> DataFrame:
    return Collections(Tables(spark, root)).messages()


def campaign_conversion_documents(spark: SparkSession, root: str) -> DataFrame:
    c = Collections(Tables(spark, root))
    return conversion.campaign_conversion_documents(c.messages(), c.campaigns())


def top_products_documents(spark: SparkSession, root: str) -> DataFrame:
    c = Collections(Tables(spark, root))
    return products.top_products_documents(c.events(), c.products(), c.users())


def recommendation_lists(spark: SparkSession, root: str) -> DataFrame:
    c = Collections(Tables(spark, root))
    return products.recommendation_lists(c.events(), c.products(), c.users())


# Graph -----------------------------------------------------------------------


class Graph:
    """Lazily built node and edge tables over one input folder."""

    def __init__(self, tables: Tables):
        self.t = tables

    @cached_property
    def messages(self) -> DataFrame:
        """Typed messages with an id; if several outputs share them, those with a repeated id are marked."""
        typed = self.t.typed_messages()
        return mark_repeats(typed.where("message_id IS NOT NULL"), ["message_id"], graph.REPEATED) if self.t.reuse else typed

    def user_nodes(self) -> DataFrame:
        return graph.user_nodes(self.t.users())

    def category_nodes(self) -> DataFrame:
        return graph.category_nodes(self.t.categories())

    def product_nodes(self) -> DataFrame:
        return graph.product_nodes(self.t.products())

    def campaign_nodes(self) -> DataFrame:
        raw = self.t.raw.campaigns
        return graph.campaign_nodes(
            normalize.campaign_rows(raw), normalize.bulk_attribute_rows(raw), normalize.subject_attribute_rows(raw)
        )

    def message_nodes(self) -> DataFrame:
        return graph.message_nodes(self.messages)

    def device_nodes(self) -> DataFrame:
        return graph.device_nodes(self.t.user_devices())

    NODE_TABLES = ["user_nodes", "category_nodes", "product_nodes", "campaign_nodes", "message_nodes", "device_nodes"]

    def nodes(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name)() for name in self.NODE_TABLES}

    def lazy_nodes(self) -> "LazyNodes":
        """Node tables built only when an edge builder asks for them."""
        return LazyNodes(self)

    def edge_builders(self) -> dict:
        """Edge table name to a function of the node tables."""
        t = self.t
        return {
            "friend_edges": lambda n: graph.friend_edges(t.user_friends(), n["user_nodes"]),
            "belongs_to_edges": lambda n: graph.belongs_to_edges(t.products(), n["product_nodes"], n["category_nodes"]),
            "sent_message_edges": lambda n: graph.sent_message_edges(self.messages, n["campaign_nodes"]),
            "has_device_edges": lambda n: graph.has_device_edges(n["device_nodes"], n["user_nodes"]),
            "device_received_edges": lambda n: graph.device_received_edges(self.messages, n["device_nodes"]),
            "user_received_edges": lambda n: graph.user_received_edges(self.messages, n["device_nodes"], n["user_nodes"]),
            "performed_event_edges": lambda n: graph.performed_event_edges(t.events_once(), n["user_nodes"]),
        }

    def edges(self) -> dict[str, DataFrame]:
        nodes = self.lazy_nodes()
        return {name: build(nodes) for name, build in self.edge_builders().items()}

    def edge(self, name: str) -> DataFrame:
        return self.edge_builders()[name](self.lazy_nodes())


class LazyNodes(dict):
    """A mapping of node table name to DataFrame that builds each table on first use."""

    def __init__(self, g: Graph):
        super().__init__()
        self.g = g

    def __missing__(self, name: str) -> DataFrame:
        self[name] = getattr(self.g, name)()
        return self[name]


def user_nodes(spark: SparkSession, root: str) -> DataFrame:
    return Graph(Tables(spark, root)).user_nodes()


def category_nodes(spark: SparkSession, root: str) -> DataFrame:
    return Graph(Tables(spark, root)).category_nodes()


def product_nodes(spark: SparkSession, root: str) -> DataFrame:
    return Graph(Tables(spark, root)).product_nodes()


def campaign_nodes(spark: SparkSession, root: str) -> DataFrame:
    return Graph(Tables(spark, root)).campaign_nodes()


def message_nodes(spark: SparkSession, root: str) -> DataFrame:
    return Graph(Tables(spark, root)).message_nodes()


def device_nodes(spark: SparkSession, root: str) -> DataFrame:
    return Graph(Tables(spark, root)).device_nodes()


def _edge(name: str):
    def run(spark: SparkSession, root: str) -> DataFrame:
        return Graph(Tables(spark, root)).edge(name)

    run.__name__ = name
    run.__doc__ = f"The {name} table of the property graph built from ``root``."
    return run


friend_edges = _edge("friend_edges")
belongs_to_edges = _edge("belongs_to_edges")
sent_message_edges = _edge("sent_message_edges")
has_device_edges = _edge("has_device_edges")
device_received_edges = _edge("device_received_edges")
user_received_edges = _edge("user_received_edges")


def performed_event_edges(spark: SparkSession, root: str) -> DataFrame:
    """The performed_event_edges table, with the users stored first so that a busy user's events can be split."""
    t = Tables(spark, root)
    return graph.performed_event_edges(t.events(), stored(graph.user_nodes(t.users()), "user_nodes"))


def campaign_conversion_graph(spark: SparkSession, root: str) -> DataFrame:
    g = Graph(Tables(spark, root, reuse=True))
    nodes = g.lazy_nodes()
    builders = g.edge_builders()
    return conversion.campaign_conversion_graph(
        nodes["campaign_nodes"],
        nodes["message_nodes"],
        builders["sent_message_edges"](nodes),
        builders["user_received_edges"](nodes),
    )


# Reports ---------------------------------------------------------------------


def _conversion(spark: SparkSession, root: str) -> DataFrame:
    return campaign_conversion(spark, root)


def purchase_ratio(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchase_ratio(_conversion(spark, root))


def reach_by_campaign_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.reach_by_campaign_type(_conversion(spark, root))


def campaigns_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaigns_by_channel(_conversion(spark, root))


def reach_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.reach_by_channel(_conversion(spark, root))


def channel_reach_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_reach_share(_conversion(spark, root))


def conversion_preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.conversion_preview(_conversion(spark, root))


def timing_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.timing_summary(read_raw(spark, root, "bench_runs", ordered=False))


def timing_matrix(spark: SparkSession, root: str) -> DataFrame:
    return reports.timing_matrix(read_raw(spark, root, "bench_runs", ordered=False))


# Messages --------------------------------------------------------------------


def decode_client_ids(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ids = t.raw.messages.select("client_id").unionByName(t.raw.first_purchases.select("client_id")).distinct()
    return ids.select("client_id", *[c.alias(n) for n, c in decode_client_id("client_id").items()])


def campaign_engagement_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return messaging.campaign_engagement_funnel(t.messages(), t.campaigns())


def daily_sends_by_channel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return messaging.daily_sends_by_channel(t.messages(), t.campaigns())


def client_engagement_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return messaging.client_engagement_history(t.messages(), t.raw.first_purchases)


def campaign_revenue_attribution(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    messages = t.messages().withColumn("user_id", user_id_of("client_id"))
    return attribution.campaign_revenue_attribution(t.typed_events(), messages, t.campaigns())


def message_load_effect(spark: SparkSession, root: str) -> DataFrame:
    return exposure.message_load_effect(Tables(spark, root).messages())


def campaign_friend_effect(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return exposure.campaign_friend_effect(t.messages(), t.user_devices(), t.campaigns(), t.user_friends())


def client_send_hours(spark: SparkSession, root: str) -> DataFrame:
    return messaging.client_send_hours(Tables(spark, root).messages())


def quarantine_raw_messages(spark: SparkSession, root: str) -> DataFrame:
    """Split raw messages into the tables ``outcome=clean`` and ``outcome=quarantine``; return the latter's rows."""
    t = Tables(spark, root)
    checked = messaging.quarantine_reasons(t.raw.messages.drop(ORDER), t.campaigns())
    out = fresh_dir(spark, "quarantine_raw_messages")
    split = checked.withColumn("outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    split.write.partitionBy("outcome").parquet(out)
    return spark.read.schema(split.schema).parquet(out).where("outcome = 'quarantine'").drop("outcome")


# Friends ---------------------------------------------------------------------


def friend_components(spark: SparkSession, root: str) -> DataFrame:
    return friends.friend_components(Tables(spark, root).user_friends())


def friend_reach_two_hops(spark: SparkSession, root: str) -> DataFrame:
    return friends.friend_reach_two_hops(Tables(spark, root).user_friends())


def products_friends_bought(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    users = stored(graph.user_nodes(t.users()), "user_nodes")
    return friends.products_friends_bought(
        graph.friend_edges(t.user_friends(), users), graph.performed_event_edges(t.events(), users)
    )


def user_friend_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return friends.user_friend_counts(t.users(), t.user_friends())


# Audits ----------------------------------------------------------------------


def audit_not_null(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_not_null(Tables(spark, root).all())


def audit_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_unique(Tables(spark, root).all())


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return audits.audit_foreign_keys(Tables(spark, root).all())


def audit_types(spark: SparkSession, root: str) -> DataFrame:
    raw = Tables(spark, root).raw
    return audits.audit_types(raw.messages, raw.first_purchases, raw.campaigns, raw.shop_events)


def load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root, reuse=True)
    g = Graph(t)
    graph_tables = {**g.nodes(), **g.edges()}
    return union_all(
        audits.row_counts(t.all(), "table"),
        audits.row_counts(Collections(t).all(), "collection"),
        audits.row_counts(graph_tables, "graph"),
    )


# Whole jobs that write -------------------------------------------------------


def normalize_raw_inputs(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.normalize_raw_inputs(Tables(spark, root, reuse=True).all(), fresh_dir(spark, "normalize_raw_inputs"))


def normalize_raw_csv_inputs(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Normalise raw header CSV files ``<root>/<table>.csv``, each a file or a folder of files.

    Writes the ten tables below ``output``, replacing what is there; without
    it, to a new folder.
    """
    tables = Tables(spark, root, reuse=True, raw=read_raw_csv_inputs(spark, root)).all()
    return pipelines.table_fill(pipelines.write_tables(tables, output or fresh_dir(spark, "normalize_raw_csv_inputs")))


def load_constrained_tables(
    spark: SparkSession, root: str, namespace: str | None = None, location: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the ten tables into ``namespace``, stored at ``location``, and refuse rows that break a constraint.

    Name both to add to what earlier loads left there; without them the load
    goes to a new namespace.  Refused rows are in ``<location>/_quarantine``.
    """
    t = Tables(spark, root, reuse=True)
    ordered = {
        "campaigns": normalize.campaign_rows(t.raw.campaigns),
        "messages": t.typed_messages(),
        "bulk_campaign_attributes": normalize.bulk_attribute_rows(t.raw.campaigns),
        "campaign_subject_attributes": normalize.subject_attribute_rows(t.raw.campaigns),
    }
    location = location or fresh_dir(spark, "load_constrained_tables")
    namespace = namespace or "clicktrail_" + location.rsplit("/", 1)[-1][:12]
    return loading.load_constrained_tables(t.all() | ordered, namespace, location, f"{location}/_quarantine", strict)


def load_relational_tables(spark: SparkSession, root: str) -> DataFrame:
    location = fresh_dir(spark, "load_relational_tables")
    namespace = "clicktrail_" + location.rsplit("/", 1)[-1][:12]
    return pipelines.load_relational_tables(Tables(spark, root, reuse=True).all(), namespace, location)


def refresh_document_collections(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.refresh_document_collections(
        Collections(Tables(spark, root, reuse=True)).all(), fresh_dir(spark, "refresh_document_collections")
    )


def build_property_graph(spark: SparkSession, root: str) -> DataFrame:
    g = Graph(Tables(spark, root, reuse=True))
    return pipelines.build_property_graph(g.nodes(), g.edge_builders(), fresh_dir(spark, "build_property_graph"))


def export_messages_csv_parts(spark: SparkSession, root: str) -> DataFrame:
    typed = normalize.build_messages(Tables(spark, root, dense=True).raw.messages, keep_order=True)
    return pipelines.export_messages_csv_parts(typed, fresh_dir(spark, "export_messages_csv_parts"))


def export_message_json_chunks(spark: SparkSession, root: str) -> DataFrame:
    docs = Collections(Tables(spark, root, dense=True)).messages(keep_order=True)
    return pipelines.export_message_json_chunks(docs, fresh_dir(spark, "export_message_json_chunks"))


def write_clustered_events(spark: SparkSession, root: str) -> DataFrame:
    return pipelines.write_clustered_events(Tables(spark, root).events(), fresh_dir(spark, "write_clustered_events"))


# Streaming -------------------------------------------------------------------


def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/state", f"{base}/checkpoint"


def ingest_messages_incremental(spark: SparkSession, root: str) -> DataFrame:
    base = fresh_dir(spark, "ingest_messages_incremental")
    return stream_jobs.ingest_messages(spark, root, "messages.parquet", f"{base}/messages", f"{base}/checkpoint")


def upsert_user_devices_incremental(spark: SparkSession, root: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "upsert_user_devices_incremental")
    return stream_jobs.upsert_user_devices(
        spark, root, "messages.parquet", "first_purchases.parquet", state, checkpoint
    ).select(*normalize.DEVICE_COLUMNS)


def merge_message_nodes_incremental(spark: SparkSession, root: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "merge_message_nodes_incremental")
    return stream_jobs.merge_message_nodes(spark, root, "messages.parquet", state, checkpoint)


def streaming_campaign_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    state, checkpoint = _stream_dirs(spark, "streaming_campaign_conversion")
    return stream_jobs.campaign_conversion(
        spark, root, "messages.parquet", t.user_devices(), t.campaigns(), state, checkpoint
    )


def streaming_top_products(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    state, checkpoint = _stream_dirs(spark, "streaming_top_products")
    return stream_jobs.top_products(
        spark, root, "shop_events.parquet", t.user_devices(), t.products(), t.categories(), state, checkpoint
    )


def event_counts_by_hour(spark: SparkSession, root: str) -> DataFrame:
    state, checkpoint = _stream_dirs(spark, "event_counts_by_hour")
    return stream_jobs.event_counts_by_hour(spark, root, "shop_events.parquet", state, checkpoint)


# Stores compared and exported --------------------------------------------------


def export_graph_import_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the property graph as files for a bulk import, below ``output`` or to a new folder."""
    g = Graph(Tables(spark, root, reuse=True))
    # The edges look up all nodes but those of messages, which are read only once.
    nodes = {name: df if name == "message_nodes" else stored(df, name) for name, df in g.nodes().items()}
    edges = {name: build(nodes) for name, build in g.edge_builders().items()}
    return graph_import.export_graph_import_files(nodes | edges, output or fresh_dir(spark, "export_graph_import_files"))


def reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    """Store the tables, the documents and the graph, read all three back and list where they differ."""
    t = Tables(spark, root, reuse=True)
    base = fresh_dir(spark, "reconcile_stores")
    tables = pipelines.write_tables(t.all(), f"{base}/tables")
    collections = Collections(t).all()
    pipelines.refresh_document_collections(collections, f"{base}/documents")
    documents = {name: spark.read.schema(df.schema).json(f"{base}/documents/{name}") for name, df in collections.items()}
    g = Graph(t)
    pipelines.build_property_graph(g.nodes(), g.edge_builders(), f"{base}/graph")
    folders = {name: "nodes" for name in g.nodes()} | {name: "edges" for name in g.edge_builders()}
    stored_graph = {name: spark.read.parquet(f"{base}/graph/{kind}/{name}") for name, kind in folders.items()}
    return reconcile.reconcile_stores(tables, documents, stored_graph)


# Models ----------------------------------------------------------------------


def purchase_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the purchase-propensity model and return every message with its score."""
    t = Tables(spark, root)
    examples = propensity.message_features(t.raw.messages, t.campaigns())
    _, scored = propensity.fit_and_score(examples)
    return scored.drop(ORDER)
