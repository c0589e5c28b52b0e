"""What the two catalogues share: deriving tables on demand, and publishing them safely."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import Future
from functools import partial, wraps
from typing import ClassVar

from pyspark.sql import DataFrame

from sigatlas.concurrency import run_concurrently
from sigatlas.operators.constraints import TableRules, enforce_constraints
from sigatlas.operators.joins import lookup
from sigatlas.operators.records import normalize_generics
from sigatlas.sources.catalog_export import export_catalog
from sigatlas.sources.staging import releasing_staged, stage_compact
from sigatlas.sources.store import Store
from sigatlas.sources.tables import Records

Step = Callable[["Catalog"], DataFrame]


class InputChangedError(ValueError):
    """A build cannot be resumed, as its finished tables describe other records."""


def once(step: Step) -> property:
    """A property that is attempted only once, however many threads ask for it."""

    @wraps(step)
    def get(catalog: Catalog) -> DataFrame:
        attempt: Future[DataFrame] = Future()
        outcome = catalog._outcomes.setdefault(step, attempt)
        if outcome is attempt:
            try:
                attempt.set_result(step(catalog))
            except BaseException as error:
                attempt.set_exception(error)
        return outcome.result()

    return property(get)


def table(step: Step) -> property:
    """A result that a build writes to its store, and that is otherwise left lazy."""
    return _draft_table_property(step, lambda rows: rows)


def shared(step: Step) -> property:
    """A result that many tables read: a build writes it to its store, or else it is staged."""
    return _draft_table_property(step, stage_compact)


def _draft_table_property(
    step: Step, without_store: Callable[[DataFrame], DataFrame]
) -> property:
    @wraps(step)
    def get(catalog: Catalog) -> DataFrame:
        if catalog.store is None:
            return without_store(step(catalog))
        return catalog.store.draft(step.__name__, partial(step, catalog))

    return once(get)


def replace_with_id(
    rows: DataFrame, dimension: DataFrame, on: str, name: str
) -> DataFrame:
    """Swap the value `on` for its id in a dimension table, as the column `name`."""
    return lookup(rows, dimension.withColumnRenamed("id", name), on).drop(on)


class Catalog(Mapping[str, DataFrame]):
    """The tables of a catalogue by name, each derived from the records when first asked for."""

    RULES: ClassVar[Mapping[str, TableRules]]
    # Tables that are published for the catalogue's maintainers, but never exported.
    BOOKKEEPING: ClassVar[tuple[str, ...]] = ()

    def __init__(self, records: Records, store: Store | None = None):
        self.records = records
        self.functions = normalize_generics(records.fn_decl)
        self.store = store
        self._outcomes: dict[Step, Future[DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.RULES:
            raise KeyError(name)
        return getattr(self, name)

    def __iter__(self) -> Iterator[str]:
        return iter(self.RULES)

    def __len__(self) -> int:
        return len(self.RULES)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        """The named tables, or all of them, derived side by side."""
        names = names or tuple(self.RULES)
        steps = (partial(getattr, self, name) for name in names)
        return dict(zip(names, run_concurrently(self.records.spark, *steps)))

    @classmethod
    def build(
        cls,
        records: Records,
        folder: str,
        *,
        export: bool = True,
        resume: bool = False,
        only: Sequence[str] = (),
    ) -> Store:
        """Write the catalogue to `folder`, and publish it once it is complete and valid.

        `records` come from tables (`Records.read`), JSON folders (`scan_records`) or a store.
        Progress is recorded after every table. With `resume`, the tables that a stopped build
        finished are kept, and a finished folder is left as it is; if either was begun on other
        records, that is an `InputChangedError`. With `only`, the build stops after the named
        tables. With `export`, JSON goes to `<folder>/export`.
        """
        store = Store(records.spark, folder)
        was_stopped = store.unfinished_job == cls.__name__
        begun_on = (store.drafts() if was_stopped else store).get("input_digest")
        if resume and begun_on is not None and not records.have_digest(begun_on):
            raise InputChangedError(f"the build in {folder} was begun on other records")
        if resume and store and not was_stopped:
            return store
        if not resume or begun_on is None:
            store.begin(cls.__name__)
        with releasing_staged():
            catalog = cls(records, store)
            if only:
                catalog.tables("input_digest", *only)
            else:
                catalog.publish(export)
        return store

    @table
    def input_digest(self) -> DataFrame:
        return self.records.digest()

    def publish(self, export: bool) -> None:
        """Finish all tables in the store and make them visible, unless one breaks a rule."""
        names = [*self.RULES, *self.BOOKKEEPING, "input_digest"]
        validate = partial(enforce_constraints, self.tables(*names), self.RULES)

        def finish() -> None:
            _, indexes = run_concurrently(self.records.spark, validate, self.index)
            names.extend(indexes)

        if export:
            export_catalog(self, f"{self.store.folder}/export", approve=finish)
        else:
            finish()
        self.store.publish(names, exported=export, **self.notes())

    def index(self) -> Sequence[str]:
        """Draft what speeds up the readers of the finished tables, and return its names."""
        return ()

    def notes(self) -> dict[str, object]:
        """Small values to publish with the tables."""
        return {}
