"""Warehouse models built directly from an export directory, without persisting intermediate tables."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loanloom.entities import BRANCHES, CUSTOMERS, LOANS
from loanloom.operators.relational import filter_date_range
from loanloom.plans import cleaning, datasets, mart, star
from loanloom.sources.exports import EXPORT_DATE, read_export


@dataclass(frozen=True)
class LoanBook:
    """The loan book in `data_dir`. Models are evaluated lazily, so a report cleans only the columns that it uses."""

    spark: SparkSession
    data_dir: str
    run_date: date = EXPORT_DATE

    def export(self, name: str) -> DataFrame:
        return read_export(self.spark, self.data_dir, name)

    @cached_property
    def raw_loans(self) -> DataFrame:
        return self.export(LOANS.export)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self.export(CUSTOMERS.export)

    @cached_property
    def raw_branches(self) -> DataFrame:
        return self.export(BRANCHES.export)

    @cached_property
    def facts(self) -> DataFrame:
        return star.fact_loans(cleaning.src_loans(self.raw_loans))

    @cached_property
    def customers(self) -> DataFrame:
        return star.dim_customers(cleaning.src_customer(self.raw_customers))

    @cached_property
    def branches(self) -> DataFrame:
        return star.dim_location(cleaning.src_location(self.raw_branches))

    @cached_property
    def mart(self) -> DataFrame:
        """The loan mart without the monthly rank, which requires an extra pass and is rarely needed downstream."""
        return mart.build_unranked_mart(self.facts, self.customers, self.branches)

    @cached_property
    def training(self) -> DataFrame:
        loans = self.mart_between(datasets.TRAINING_START, datasets.TRAINING_END)
        return datasets.ml_training(loans, as_of=self.run_date)

    @cached_property
    def testing(self) -> DataFrame:
        loans = self.mart_between(datasets.TESTING_START, datasets.TESTING_END)
        return datasets.ml_testing(loans, as_of=self.run_date)

    @cached_property
    def inference(self) -> DataFrame:
        return datasets.ml_inference(
            self.mart_between(datasets.INFERENCE_START, datasets.INFERENCE_END)
        )

    def mart_between(self, start: date, end: date) -> DataFrame:
        """Return the `mart` rows for loans disbursed between `start` and `end`, inclusive.

        The facts are filtered first because Spark would not push this predicate down through a salted join.
        """
        facts = filter_date_range(self.facts, "disbursement_date", start, end)
        return mart.build_unranked_mart(facts, self.customers, self.branches)
