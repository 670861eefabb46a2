"""Metric model definitions and their persistence alongside the marts they describe."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import KW_ONLY, asdict, dataclass
from typing import Literal, Self

from ordermill.errors import UnknownNameError
from ordermill.session import create_local_dataframe
from ordermill.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Term:
    """A model element that users reference by name or synonym."""

    name: str
    _: KW_ONLY
    synonyms: tuple[str, ...] = ()
    description: str = ""


@dataclass(frozen=True)
class Entity(Term):
    """A mart and its key. ``key_repeats`` indicates that dirty data may contain duplicate keys."""

    relation: str
    key: str
    key_repeats: bool = False


@dataclass(frozen=True)
class Relationship(Term):
    """A many-to-one relationship from ``child`` to ``parent``.

    As in a star schema, the child has foreign keys to its parent and all other ancestors.
    """

    child: str
    parent: str


@dataclass(frozen=True)
class Attribute(Term):
    """A fact or dimension, defined by an entity's column or an SQL ``expression`` on the entity.

    ``label`` is the column that holds the display name for each value.
    """

    entity: str
    expression: str | None = None
    label: str | None = None


@dataclass(frozen=True)
class Metric(Term):
    """The ``sum`` of a fact, or a count of an entity's ``rows`` or non-null ``keys``."""

    entity: str
    aggregate: Literal["sum", "keys", "rows"]
    fact: str | None = None


_SECTIONS = {
    "entities": Entity,
    "relationships": Relationship,
    "facts": Attribute,
    "dimensions": Attribute,
    "metrics": Metric,
    "groupings": Attribute,
}


def build_synonym_map(terms: Iterable[Term]) -> dict[str, str]:
    """Map each lowercased name and synonym to its canonical name."""
    return {
        alias.lower(): term.name
        for term in terms
        for alias in (term.name, *term.synonyms)
    }


@dataclass(frozen=True)
class MetricModel:
    """A queryable semantic model. Synonyms resolve per section, as sections may share a synonym.

    ``groupings`` are keys and calendar periods. They work like dimensions, but are not listed.
    """

    entities: tuple[Entity, ...]
    relationships: tuple[Relationship, ...]
    facts: tuple[Attribute, ...]
    dimensions: tuple[Attribute, ...]
    metrics: tuple[Metric, ...]
    groupings: tuple[Attribute, ...] = ()

    def entity(self, name: str) -> Entity:
        """Look up an entity by name or synonym, ignoring case and surrounding spaces."""
        return _resolve_term(self.entities, name, "entity")

    def fact(self, name: str) -> Attribute:
        """Look up a fact by name or synonym."""
        return _resolve_term(self.facts, name, "fact")

    def dimension(self, name: str) -> Attribute:
        """Look up a dimension or grouping by name or synonym."""
        return _resolve_term(self.dimensions + self.groupings, name, "dimension")

    def attribute(self, name: str) -> Attribute:
        """Look up a dimension, grouping or fact by name or synonym."""
        return _resolve_term(
            self.dimensions + self.groupings + self.facts, name, "dimension or fact"
        )

    def metric(self, name: str) -> Metric:
        """Look up a metric by name or synonym."""
        return _resolve_term(self.metrics, name, "metric")

    def ancestors(self, entity: str) -> list[Entity]:
        """Return an entity's ancestors, nearest first."""
        parents = [rel.parent for rel in self.relationships if rel.child == entity]
        return [
            ancestor
            for name in parents
            for ancestor in (self.entity(name), *self.ancestors(name))
        ]

    def finest(self, entities: Iterable[str]) -> Entity:
        """Return the finest-grained of the given entities: the one with the most ancestors."""
        return self.entity(max(entities, key=lambda name: len(self.ancestors(name))))

    def publish(self, warehouse: Warehouse) -> None:
        """Write the definitions to the ``metric_model`` mart, overwriting any previous model."""
        rows = [
            (section, position, term.name, json.dumps(asdict(term)))
            for section in _SECTIONS
            for position, term in enumerate(getattr(self, section))
        ]
        schema = "section string, place int, name string, definition string"
        definitions = create_local_dataframe(warehouse.spark, rows, schema)
        warehouse.table("marts", "metric_model").replace(definitions.hint("rebalance"))

    @classmethod
    def published_in(cls, warehouse: Warehouse) -> Self:
        """Load the latest published model from a warehouse, where it has one row per term."""
        sections = dict.fromkeys(_SECTIONS, ())
        for row in sorted(warehouse.table("marts", "metric_model").read().collect()):
            fields = json.loads(row.definition)
            fields["synonyms"] = tuple(fields["synonyms"])
            sections[row.section] += (_SECTIONS[row.section](**fields),)
        return cls(**sections)


def _resolve_term[T: Term](terms: Sequence[T], name: str, kind: str) -> T:
    by_name = {term.name: term for term in terms}
    canonical_name = build_synonym_map(terms).get(name.strip(" ").lower())
    if canonical_name is None:
        raise UnknownNameError(
            f"no {kind} is called {name!r}; there are {', '.join(by_name)}"
        )
    return by_name[canonical_name]
