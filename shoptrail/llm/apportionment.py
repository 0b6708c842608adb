"""Apportionment methods for allocating a budget proportionally, subject to caps."""

import heapq
import math
from collections.abc import Sequence
from fractions import Fraction
from numbers import Real


def allocate_capped_shares(
    total: Real, weights: Sequence[Real], caps: Sequence[Real]
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each share and redistributing the excess among the rest."""
    weights = [Fraction(weight) for weight in weights]
    shares = [Fraction(0)] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(weights)
    eligible_indices = (index for index, weight in enumerate(weights) if weight > 0)
    for index in sorted(eligible_indices, key=lambda i: caps[i] / weights[i]):
        shares[index] = min(
            Fraction(caps[index]), remaining * weights[index] / remaining_weight
        )
        remaining -= shares[index]
        remaining_weight -= weights[index]
    return shares


def allocate_sainte_lague(
    seats: int, votes: Sequence[Fraction | int], caps: Sequence[int]
) -> list[int]:
    """Allocate each seat to the party below its cap with the highest quotient ``votes / (2 * allocated + 1)``.

    Ties go to the lower index, and a party without votes gets no seats. Seats guaranteed by a common
    divisor are allocated up front, so only a few per party are allocated one at a time.
    """
    total_votes = sum(votes)
    if not total_votes:
        return [0] * len(votes)
    guaranteed_seats = max(Fraction(0), seats - Fraction(len(votes), 2))
    allocated = [
        min(cap, math.floor(vote * guaranteed_seats / total_votes + Fraction(1, 2)))
        for vote, cap in zip(votes, caps)
    ]
    quotients: list[tuple[Fraction, int]] = []

    def push_quotient(party: int) -> None:
        if votes[party] and allocated[party] < caps[party]:
            heapq.heappush(
                quotients, (-Fraction(votes[party], 2 * allocated[party] + 1), party)
            )

    for party in range(len(votes)):
        push_quotient(party)
    remaining = seats - sum(allocated)
    while remaining and quotients:
        _, winner = heapq.heappop(quotients)
        allocated[winner] += 1
        remaining -= 1
        push_quotient(winner)
    return allocated
