"""Search applicants' addresses for any piece of text, with a saved index.

The index lists, for every run of three characters (gram), the applications
whose addresses hold it, sorted by gram.  A search reads only the lists of its
own grams: an address that contains the text is in all of them.  What remains is
confirmed on the addresses themselves.  Two end marks follow every address, so
each of its characters begins a gram, and a text of one or two characters is
found through all grams that begin with it.

Letters match in either case.  Nothing is trimmed, and no character is special.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.session import new_work_dir
from permitflow.sources.tables import SourceTables

GRAM = 3
END = "\u0000"
ADDRESSES = ("current_address", "permanent_address")
SEARCHES = ("lashkari kot", "Street 7,", "OPPOSITE", "7,", "%")


def _grams(text: Column) -> Column:
    """Distinct grams of a text, its end included; none for an empty one."""
    starts = F.sequence(F.lit(1), F.char_length(text))
    marked = F.concat(text, F.lit(END * (GRAM - 1)))
    return F.when(F.char_length(text) > 0, F.array_distinct(F.transform(starts, lambda i: marked.substr(i, F.lit(GRAM)))))


class AddressIndex:
    """A saved index over ``applications(id, current_address, permanent_address)`` in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.texts_path, self.lists_path, self.spark = f"{folder}/texts", f"{folder}/lists", spark

    def build(self, applications: DataFrame) -> AddressIndex:
        """Save the addresses by id, and the lists of ids by gram."""
        lowered = applications.select("id", *[F.lower(c).alias(c) for c in ADDRESSES])
        lowered.repartitionByRange("id").sortWithinPartitions("id").write.mode("overwrite").parquet(self.texts_path)
        both = F.array_union(*[F.coalesce(_grams(F.col(c)), F.array().cast("array<string>")) for c in ADDRESSES])
        # Sorted by gram and id: a common gram's list spreads over several files, a rare one's is one short stretch.
        (self.spark.read.parquet(self.texts_path).select(F.explode(both).alias("gram"), "id")
         .repartitionByRange("gram", "id").sortWithinPartitions("gram", "id")
         .write.mode("overwrite").parquet(self.lists_path))
        return self

    def candidates(self, text: str) -> DataFrame:
        """Ids of the applications that are in the lists of all the text's grams."""
        lists = self.spark.read.parquet(self.lists_path)
        text = text.lower()
        if len(text) < GRAM:
            return lists.where(F.col("gram").startswith(text)).select("id").distinct()
        grams = {text[i:i + GRAM] for i in range(len(text) - GRAM + 1)}
        return (lists.where(F.col("gram").isin(*sorted(grams))).groupBy("id").agg(F.count("*").alias("grams"))
                .where(F.col("grams") == len(grams)).select("id"))

    def search(self, texts: Iterable[str]) -> DataFrame:
        """``search_text, application_id, in_current, in_permanent`` for every text and application with it."""
        wanted = reduce(DataFrame.union, [self.candidates(text).select(F.lit(text).alias("search_text"), "id")
                                          for text in texts])
        found = [F.coalesce(F.contains(F.col(c), F.lower("search_text")), F.lit(False)) for c in ADDRESSES]
        return (wanted.join(self.spark.read.parquet(self.texts_path), "id")
                .select("search_text", F.col("id").alias("application_id"), found[0].alias("in_current"),
                        found[1].alias("in_permanent"))
                .where("in_current or in_permanent"))


def applicant_address_search(spark: SparkSession, root: str, texts: Iterable[str] = SEARCHES) -> DataFrame:
    """Index all applications' addresses once, then find every text in them."""
    index = AddressIndex(spark, new_work_dir(spark, "address-index"))
    return index.build(SourceTables(spark, root).applications).search(texts)


# ------------------------------------------------ reference SQL (DuckDB dialect)

APPLICANT_ADDRESS_SEARCH_SQL = f"""
SELECT search_text, id AS application_id,
       COALESCE(contains(lower(current_address), lower(search_text)), false) AS in_current,
       COALESCE(contains(lower(permanent_address), lower(search_text)), false) AS in_permanent
FROM applications, (SELECT unnest({list(SEARCHES)}) AS search_text)
WHERE in_current OR in_permanent
"""
