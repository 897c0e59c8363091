"""Encryption policies: ordered rules that replace a target column by tokens
keyed on the secret and a list of context columns.

A policy is applied as a chain of projections; rules run in declared order, so
a context column encrypted by an earlier rule is read as its token, and
decryption runs the rules in reverse.  Rows that a rule cannot encrypt (a
non-NULL value whose context holds a NULL) are set aside with the reason.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.crypto import COMPAT, SECRET_NAME, Secret, decrypt_value, encrypt_value

CONTEXT_SEPARATOR = ", "


class PolicyError(ValueError):
    """A policy that cannot be applied to a table."""


def split_context(text: str) -> tuple[str, ...]:
    """Context names as written: split on exactly ', ', never trimmed."""
    return tuple(text.split(CONTEXT_SEPARATOR))


@dataclass(frozen=True)
class Rule:
    target: str
    context: tuple[str, ...]

    @property
    def uses_secret(self) -> bool:
        return SECRET_NAME in self.context

    @property
    def context_columns(self) -> tuple[str, ...]:
        return tuple(c for c in self.context if c != SECRET_NAME)


@dataclass(frozen=True)
class Policy:
    rules: tuple[Rule, ...] = ()

    @classmethod
    def of(cls, pairs: Iterable[tuple[str, str | Sequence[str]]]) -> Policy:
        rules = []
        for target, context in pairs:
            ctx = split_context(context) if isinstance(context, str) else tuple(context)
            rules.append(Rule(target, ctx))
        return cls(tuple(rules))

    @property
    def once(self) -> Policy:
        """Each rule once: one listed again with the same context adds nothing."""
        return Policy(tuple(dict.fromkeys(self.rules)))

    def problems(self, columns: Sequence[str]) -> list[str]:
        """Problem codes for applying this policy to ``columns`` (exact names)."""
        found = set()
        cols = set(columns)
        seen = set()
        for r in self.rules:
            if r.target not in cols or any(c not in cols for c in r.context_columns):
                found.add("unknown_column")
            if r.target in r.context:
                found.add("self_context")
            if r.target in seen:
                found.add("duplicate_rule")
            seen.add(r.target)
        return sorted(found)

    def check(self, columns: Sequence[str]) -> None:
        problems = self.once.problems(columns)
        if problems:
            raise PolicyError(f"policy cannot be applied: {', '.join(problems)}")


def _context_refs(rule: Rule) -> list[Column | None]:
    return [None if c == SECRET_NAME else F.col(f"`{c}`") for c in rule.context]


def unencryptable(policy: Policy) -> Column:
    """Per row: array of ``(target_column, null_column)`` for every rule whose
    value is not NULL while a context column (other than ``key``) is NULL; the
    first NULL context column in list order is named.  A rule listed again is
    evaluated once and named as often as it is listed."""
    reasons = []
    for r, times in Counter(policy.rules).items():
        if not r.context_columns:
            continue
        first_null = F.coalesce(
            *[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in r.context_columns]
        )
        reason = F.struct(F.lit(r.target).alias("target_column"), first_null.alias("null_column"))
        reasons.append(
            F.when(
                F.col(f"`{r.target}`").isNotNull() & first_null.isNotNull(),
                F.array_repeat(reason, times),
            )
        )
    if not reasons:
        return F.array().cast("array<struct<target_column:string,null_column:string>>")
    return F.flatten(F.filter(F.array(*reasons), lambda x: x.isNotNull()))


def encryptable(policy: Policy) -> Column:
    """True for rows every rule can encrypt."""
    cond = F.lit(True)
    for r in policy.once.rules:
        for c in r.context_columns:
            cond = cond & ~(F.col(f"`{r.target}`").isNotNull() & F.col(f"`{c}`").isNull())
    return cond


def encrypt_columns(df: DataFrame, policy: Policy, secret: Secret, mode: str = COMPAT) -> DataFrame:
    """Replace every rule's target by tokens, in declared order, keeping all
    rows and positions.  Callers filter unencryptable rows first."""
    for r in policy.once.rules:
        df = df.withColumn(r.target, encrypt_value(F.col(f"`{r.target}`"), secret, _context_refs(r), mode))
    return df


def encrypt_table(df: DataFrame, policy: Policy, secret: Secret, mode: str = COMPAT) -> DataFrame:
    """Apply a policy: rows a rule cannot encrypt are not returned, the others
    keep every column in place.  The policy is checked against the schema
    before any data is read."""
    policy.check(df.columns)
    if not policy.rules:
        return df
    return encrypt_columns(df.where(encryptable(policy)), policy, secret, mode)


def decrypt_table(df: DataFrame, policy: Policy, secret: Secret, mode: str = COMPAT) -> DataFrame:
    """Invert :func:`encrypt_table`: rules are decrypted in reverse order so
    every rule sees its context exactly as it was at encryption time."""
    policy.check(df.columns)
    for r in reversed(policy.once.rules):
        df = df.withColumn(r.target, decrypt_value(F.col(f"`{r.target}`"), secret, _context_refs(r), mode))
    return df


def rotate_secret(
    df: DataFrame,
    policy: Policy,
    old: Secret,
    new: Secret,
    mode: str = COMPAT,
) -> DataFrame:
    """Re-encrypt tokens from ``old`` to ``new`` in one projection per rule.

    Clear values exist only inside the expression of each projection and are
    never materialised as a column of the result.  Rules whose context holds
    another rule's target are handled by decrypting the whole policy under the
    old secret and re-encrypting under the new one inside the same plan.
    """
    policy.check(df.columns)
    targets = {r.target for r in policy.rules}
    independent = all(not (set(r.context_columns) & targets) for r in policy.rules)
    if independent:
        for r in policy.once.rules:
            ctx = _context_refs(r)
            clear = decrypt_value(F.col(f"`{r.target}`"), old, ctx, mode)
            df = df.withColumn(r.target, encrypt_value(clear, new, ctx, mode))
        return df
    return encrypt_columns(decrypt_table(df, policy, old, mode), policy, new, mode)
