"""Fraud rule definitions, applied by `scoring`."""

from dataclasses import dataclass, replace
from datetime import timedelta
from typing import ClassVar, Literal

from cardwatch.functions.clock import interval
from cardwatch.operators.timelines import LookBack
from cardwatch.plans.transactions import SUCCEEDED

# Downstream consumers match these event types exactly. In order: expired passport, blocked passport, inactive
# contract, different cities within one hour, and four decreasing transactions with one success in 20 minutes.
EXPIRED_PASSPORT_EVENT = "просроченный паспорт"
BLACKLISTED_PASSPORT_EVENT = "заблокированный паспорт"
EXPIRED_ACCOUNT_EVENT = "не действующий договор"
CITY_CHANGE_EVENT = "в разных городах в течение одного часа"
AMOUNT_PROBING_EVENT = "4 убывающие транзакции с одной успешной в течение 20 минут"

# How to report a hit when its card has multiple holder rows: "each" reports every row, "greatest" picks the maximum
# by passport, name and phone, and "nobody" drops the hit from the report.
MultipleHolderPolicy = Literal["each", "greatest", "nobody"]


@dataclass(frozen=True)
class DocumentRule:
    """Flag card use on dates when a passport or account is invalid. Each person is reported once per run.

    Attributes:
        condition: SQL predicate over `event_date`, the holder's columns and the holder's `blacklist_date`.
    """

    event_type: str
    condition: str


EXPIRED_PASSPORT = DocumentRule(
    EXPIRED_PASSPORT_EVENT, "event_date > passport_valid_to"
)
EXPIRED_ACCOUNT = DocumentRule(EXPIRED_ACCOUNT_EVENT, "event_date > account_valid_to")
# The daily report treats the blacklist date as the last day of a block. `BLACKLISTED_SINCE` treats it as the first.
BLACKLISTED_UNTIL = DocumentRule(
    BLACKLISTED_PASSPORT_EVENT, "event_date <= blacklist_date"
)
BLACKLISTED_SINCE = DocumentRule(
    BLACKLISTED_PASSPORT_EVENT, "event_date >= blacklist_date"
)


@dataclass(frozen=True)
class CityChangeRule:
    """Flag a change of city at most `limit` after a card's previous transaction. Null cities never match."""

    limit: timedelta = timedelta(hours=1)
    name: str = "city_change"
    event_type: str = CITY_CHANGE_EVENT
    several_holders: MultipleHolderPolicy = "greatest"
    outgoing_only: ClassVar[bool] = False

    @property
    def steps(self) -> list[LookBack]:
        return [
            LookBack(
                1,
                {
                    "previous_dt": "lag(transaction_date) OVER ({window})",
                    "previous_city": "lag(city) OVER ({window})",
                },
            )
        ]

    @property
    def condition(self) -> str:
        return f"city != previous_city AND transaction_date - previous_dt <= {interval(self.limit)}"

    @property
    def screen(self) -> LookBack:
        """A prefilter step that drops most rows. For this rule it applies the full condition."""
        return replace(self.steps[0], still_needed=self.condition)


@dataclass(frozen=True)
class AmountProbingRule:
    """Flag four outgoing attempts on a card within `span` where amounts rise or fall and only the last succeeds.

    Each amount is compared with the previous one of the same operation type, regardless of age. The daily report
    requires four increases, although its event type says decreasing amounts; `AMOUNT_FALLING` follows that wording.

    Attributes:
        comparisons: Number of trailing attempts, out of the four, whose amount must change in `direction`.
    """

    direction: Literal["rising", "falling"] = "rising"
    comparisons: int = 4
    span: timedelta = timedelta(minutes=20)
    name: str = "amount_probing"
    event_type: str = AMOUNT_PROBING_EVENT
    several_holders: MultipleHolderPolicy = "nobody"
    attempts: ClassVar[int] = 4
    outgoing_only: ClassVar[bool] = True

    def __post_init__(self):
        if (
            self.direction not in ("rising", "falling")
            or not 1 <= self.comparisons <= self.attempts
        ):
            raise ValueError(
                f"amounts must be rising or falling in 1 to {self.attempts} comparisons"
            )

    @property
    def moved(self) -> str:
        """A SQL expression that is 1 if a row's amount changed in the rule's direction, and 0 otherwise."""
        return f"IF(amount {'>' if self.direction == 'rising' else '<'} previous_amount, 1, 0)"

    @property
    def move_count(self) -> str:
        """The name of the feature column that counts amount changes in the rule's direction."""
        return f"{self.direction}_of_last_{self.comparisons}"

    @property
    def steps(self) -> list[LookBack]:
        preceding_rows = self.attempts - 1
        features = {
            self.move_count: f"sum({self.moved}) OVER ({{window}} ROWS {self.comparisons - 1} PRECEDING)",
            "success_count": f"sum(IF({SUCCEEDED}, 1, 0)) OVER ({{window}} ROWS {preceding_rows} PRECEDING)",
            "first_dt": f"lag(transaction_date, {preceding_rows}) OVER ({{window}})",
        }
        return [
            LookBack(
                1,
                {"previous_amount": "lag(amount) OVER ({window})"},
                lane=("oper_type",),
            ),
            LookBack(preceding_rows, features, lane=("outgoing",)),
        ]

    @property
    def condition(self) -> str:
        return (
            f"outgoing AND {self.move_count} = {self.comparisons} AND success_count = 1 AND {SUCCEEDED}"
            f" AND transaction_date - first_dt <= {interval(self.span)}"
        )

    @property
    def screen(self) -> LookBack:
        """A prefilter step that drops most rows before the rule's two sorts, since few cards have enough failures."""
        unbounded_window = (
            "{window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
        )
        failure_count = f"count_if(outgoing AND ({SUCCEEDED}) IS NOT TRUE) OVER ({unbounded_window})"
        return LookBack(
            1,
            {"failure_count": failure_count},
            still_needed=f"failure_count >= {self.attempts - 1}",
        )


SequenceRule = CityChangeRule | AmountProbingRule

CITY_CHANGE = CityChangeRule()
AMOUNT_PROBING = AmountProbingRule()
AMOUNT_FALLING = AmountProbingRule(
    "falling", comparisons=3, name="amount_falling", several_holders="each"
)


@dataclass(frozen=True)
class RuleSet:
    """The rules applied in a report. Defaults to the daily report's rules."""

    documents: tuple[DocumentRule, ...] = (
        EXPIRED_PASSPORT,
        BLACKLISTED_UNTIL,
        EXPIRED_ACCOUNT,
    )
    sequences: tuple[SequenceRule, ...] = (CITY_CHANGE, AMOUNT_PROBING)


DAILY_RULES = RuleSet()
