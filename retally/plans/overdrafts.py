"""Account balances with overdrawing transactions declined.

Whether a transaction is declined depends on all earlier ones, so this needs an ordered fold, not a sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retally.operators.fold import SpeculationStrategy, fold

_OUTPUT_FIELDS = ("accepted", "declined", "balance", "first_declined_seq")

# The state also tracks ``cushion``, the minimum balance after an accepted transaction, and
# ``shortfall``, the minimum deficit of a declined one. Every accept/decline decision stays the same
# if the opening balance is lower by at most ``cushion`` or higher by less than ``shortfall``.
_STATE_FIELDS = (*_OUTPUT_FIELDS, "cushion", "shortfall")


def compute_balances_without_overdraft(
    valid_df: DataFrame, opening_balance: int = 0
) -> DataFrame:
    """Return each customer's accepted and declined counts, balance, and first declined ``seq``."""
    initial_state = _initial_account_state(F.lit(opening_balance).cast("bigint"))
    speculation = SpeculationStrategy(
        lambda account: _initial_account_state(account["balance"]), _merge_chunk_state
    )
    transactions_df = valid_df.select("customer", "seq", "amount")
    states_df = fold(
        transactions_df, ["customer"], initial_state, _apply_transaction, speculation
    )
    return states_df.select("customer", *[f"state.{field}" for field in _OUTPUT_FIELDS])


def _build_account_state(**fields: Column) -> Column:
    return F.struct(
        *[
            fields.get(name, F.lit(None)).cast("bigint").alias(name)
            for name in _STATE_FIELDS
        ]
    )


def _initial_account_state(balance: Column) -> Column:
    return _build_account_state(accepted=F.lit(0), declined=F.lit(0), balance=balance)


def _apply_transaction(account: Column, transaction: Column) -> Column:
    new_balance = account["balance"] + transaction["amount"]
    current = {name: account[name] for name in _STATE_FIELDS}
    on_accept = {
        "accepted": account["accepted"] + 1,
        "balance": new_balance,
        "cushion": F.least(account["cushion"], new_balance),
    }
    on_decline = {
        "declined": account["declined"] + 1,
        "first_declined_seq": F.coalesce(
            account["first_declined_seq"], transaction["seq"]
        ),
        "shortfall": F.least(account["shortfall"], -new_balance),
    }
    accepted = _build_account_state(**current | on_accept)
    declined = _build_account_state(**current | on_decline)
    return F.when(new_balance >= 0, accepted).otherwise(declined)


def _merge_chunk_state(account: Column, opening: Column, closing: Column) -> Column:
    balance_delta = account["balance"] - opening["balance"]
    speculation_failed = (balance_delta < -closing["cushion"]) | (
        balance_delta >= closing["shortfall"]
    )
    merged_state = _build_account_state(
        accepted=account["accepted"] + closing["accepted"],
        declined=account["declined"] + closing["declined"],
        balance=closing["balance"] + balance_delta,
        first_declined_seq=F.coalesce(
            account["first_declined_seq"], closing["first_declined_seq"]
        ),
    )
    return F.when(speculation_failed, None).otherwise(merged_state)
