"""Customer records that likely describe the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlake.functions import normalize_spaces
from carlake.operators.graph import components_by_shared_keys

# Characters to insert, delete or replace within which two typed texts count as the same.
MAX_EDITS = 2


def customer_link_keys(clientes: DataFrame) -> DataFrame:
    """(id_clientes, key): the normalised address when non-empty, and the normalised
    name with the dealership when both are present. Case and spacing do not matter;
    accents do."""
    address = normalize_spaces("endereco")
    name = normalize_spaces("cliente")
    by_address = clientes.where(address.isNotNull() & (address != "")).select(
        "id_clientes", F.concat(F.lit("endereco:"), address).alias("key"))
    by_name = clientes.where(name.isNotNull() & (name != "") & F.col("id_concessionarias").isNotNull()).select(
        "id_clientes", F.concat(F.lit("cliente:"), F.col("id_concessionarias").cast("string"), F.lit(":"), name).alias("key"))
    return by_address.unionByName(by_name)


def duplicate_customer_groups(clientes: DataFrame) -> DataFrame:
    """Customers in groups of two or more linked records: (id_clientes, grupo, tamanho)."""
    components = components_by_shared_keys(customer_link_keys(clientes), node="id_clientes", key="key")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("tamanho"))
    return (
        components.join(sizes.where(F.col("tamanho") >= 2), "component")
        .select("id_clientes", F.col("component").alias("grupo"), "tamanho")
    )


def _piece(text: Column, length: Column, part: int, shift: int = 0) -> Column:
    """Hash of one third of a text of ``length`` characters, read ``shift`` characters further on."""
    start, stop = (F.floor(length * k / (MAX_EDITS + 1)).cast("int") for k in (part, part + 1))
    return F.xxhash64(length, F.lit(part), F.substring(text, start + (shift + 1), stop - start))


def _own_pieces(text: Column) -> Column:
    return F.array(*[_piece(text, F.char_length(text), part) for part in range(MAX_EDITS + 1)])


def _pieces_within_edits(text: Column) -> Column:
    """Every piece that a text at most MAX_EDITS away can share with this one.

    Two edits leave one of three pieces whole. Edits before that piece move it,
    and those after it make up the rest of the difference in length.
    """
    return F.array_distinct(F.array(*[
        _piece(text, F.char_length(text) - longer, part, shift)
        for longer in range(-MAX_EDITS, MAX_EDITS + 1) for part in range(MAX_EDITS + 1)
        for shift in range(-part, part + 1) if abs(longer - shift) <= MAX_EDITS - part]))


def _named(table: DataFrame, name: str) -> DataFrame:
    return table.select("*", normalize_spaces(name).alias("_name"), normalize_spaces("endereco").alias("_address"))


def match_typed_registrations(cadastros: DataFrame, clientes: DataFrame) -> DataFrame:
    """For each registration the customer it repeats: (id_cadastros, clientes_parecidos, id_clientes, distancia).

    Name and address may each differ by MAX_EDITS characters; case and spacing
    do not matter, and an empty or missing name or address matches nothing.
    Candidates share a piece of the name and one of the address at once, so a
    common surname or street alone brings nobody together. Only pieces that
    some customer has are combined, a few of the hundreds of combinations.
    Customers who share both texts are compared once. Every join is sorted and
    merged: Spark estimates tables of pieces far too small and would broadcast them.
    """
    filled = (F.col("_name") != "") & (F.col("_address") != "")
    typed = _named(cadastros, "nome")
    known = _named(clientes, "cliente").where(filled).groupBy("_name", "_address").agg(
        F.count(F.lit(1)).alias("customers"), F.min("id_clientes").alias("id_clientes"))
    wanted = typed.where(filled).select("_name", "_address").distinct()

    def shared_pieces(text: str) -> DataFrame:
        own = known.select(F.explode(_own_pieces(F.col(text))).alias("_piece")).distinct()
        tried = wanted.select(text).distinct().select(text, F.explode(_pieces_within_edits(F.col(text))).alias("_piece"))
        return tried.join(own.hint("merge"), "_piece").groupBy(text).agg(F.collect_list("_piece").alias(f"{text}_pieces"))

    def keyed(texts: DataFrame, names: Column, addresses: Column) -> DataFrame:
        both = F.flatten(F.transform(names, lambda n: F.transform(addresses, lambda a: F.xxhash64(n, a))))
        return texts.select("*", F.explode(F.array_distinct(both)).alias("_key"))

    pieces = wanted.join(shared_pieces("_name").hint("merge"), "_name").join(shared_pieces("_address").hint("merge"), "_address")
    keys = keyed(pieces, F.col("_name_pieces"), F.col("_address_pieces")).select(
        F.col("_name").alias("typed_name"), F.col("_address").alias("typed_address"), "_key")
    name_edits, address_edits = F.levenshtein("_name", "typed_name", MAX_EDITS), F.levenshtein("_address", "typed_address", MAX_EDITS)
    best = (
        keyed(known, _own_pieces(F.col("_name")), _own_pieces(F.col("_address"))).join(keys.hint("merge"), "_key")
        .where((name_edits >= 0) & (address_edits >= 0))
        .select("typed_name", "typed_address", "_name", "_address", "customers", "id_clientes", (name_edits + address_edits).alias("distancia")).distinct()
        .groupBy("typed_name", "typed_address")
        .agg(F.sum("customers").alias("customers"), F.min(F.struct("distancia", "id_clientes")).alias("best"))
    )
    found = (F.col("_name") == F.col("typed_name")) & (F.col("_address") == F.col("typed_address"))
    return typed.join(best.hint("merge"), found, "left").select(
        "id_cadastros", F.coalesce("customers", F.lit(0)).cast("long").alias("clientes_parecidos"), "best.id_clientes", "best.distancia")
