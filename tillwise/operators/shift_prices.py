"""Choosing the shifts of one site by prices.

Every date and slot has a price that rises while people are missing and falls while there are
too many; every person's hours have a price that keeps them between floor and cap. At given
prices each person's best shift of a day is a look-up, so prices settle in a few hundred quick
rounds. They also prove a lower bound: no roster can cost less than what the prices add up to
(Lagrangian duality). A roster is then built at these prices and improved by emptying a few
days and people at a time and filling them again, until it is close enough to the bound.

The arrays hold one site: a dozen people, two weeks and the legal shift shapes. Sites are
independent, so Spark works on all of them in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MISSING = 5.0   # price limit of a missing person-slot, in hourly wages: dearer than any shift that fills it
UNPAID = 10.0   # price of an hour below someone's floor, in hourly wages


def slot_matrix(masks: np.ndarray, slots: int) -> np.ndarray:
    return (masks[:, None] >> np.arange(slots) & 1).astype(np.float32)


@dataclass
class Site:
    """``covers[k]`` has the slots of shape k; ``barred[p, d, k]`` is infinite where p may not work it on day d."""

    covers: np.ndarray
    barred: np.ndarray
    required: np.ndarray
    rate: np.ndarray
    floor: np.ndarray
    cap: np.ndarray
    slot_hours: float
    slack: float

    def __post_init__(self):
        self.hours = self.covers.sum(1) * self.slot_hours
        self.wage = max(self.rate.max(initial=0), 1.0)

    def prices(self, rounds: int = 300) -> tuple[float, np.ndarray, np.ndarray]:
        """(lower bound, price of each date and slot, price of each person's hours)."""
        floor, cap = self.floor - self.slack, self.cap + self.slack
        needed = self.required > 0
        slot = needed * (self.wage * self.slot_hours)
        hour = np.zeros(len(self.rate))
        best = -np.inf, slot, hour
        for step in self.wage * self.slot_hours * 0.98 ** np.arange(rounds):
            reduced = (self.rate - hour)[:, None, None] * self.hours - slot @ self.covers.T + self.barred
            shape = reduced.argmin(2)
            gain = np.take_along_axis(reduced, shape[:, :, None], 2)[:, :, 0]
            works = gain < 0
            bound = (slot * self.required).sum() + np.where(hour > 0, hour * floor, hour * cap).sum() + gain[works].sum()
            if bound > best[0]:
                best = bound, slot, hour
            worked = (self.hours[shape] * works).sum(1)
            missing = self.required - (self.covers[shape] * works[:, :, None]).sum(0)
            slot = np.clip(slot + 0.3 * step * missing, 0, MISSING * self.wage) * needed
            off = np.where((worked < floor) | (hour > 0), floor - worked, np.where((worked > cap) | (hour < 0), cap - worked, 0))
            hour = np.clip(hour + 0.05 * step * off, -2 * UNPAID * self.wage, 2 * UNPAID * self.wage)
        return best


class Roster:
    """``chosen[p, d]`` is the shape that person p works on day d, or -1."""

    def __init__(self, site: Site):
        self.site = site
        self.chosen = np.full(site.barred.shape[:2], -1)
        self.missing = site.required.astype(np.float32)
        self.worked = np.zeros(len(site.rate))

    def cost(self) -> float:
        """Wages, with what is missing in people and hours priced on top."""
        site = self.site
        return ((site.rate * self.worked).sum() + UNPAID * site.wage * np.maximum(0, site.floor - site.slack - self.worked).sum()
                + MISSING * site.wage * np.maximum(0, self.missing).sum())

    def place(self, person: int, day: int, shape: int, times: int = 1) -> None:
        self.missing[day] -= times * self.site.covers[shape]
        self.worked[person] += times * self.site.hours[shape]
        self.chosen[person, day] = shape if times > 0 else -1

    def clear(self, person: int, day: int) -> None:
        if self.chosen[person, day] >= 0:
            self.place(person, day, self.chosen[person, day], -1)

    def fill(self, day: int, people, worth: np.ndarray, hour: np.ndarray | None = None) -> None:
        """Give out the most worthwhile shifts of a day until none is worth its wage.

        ``worth`` is what covering a missing slot brings. Hours cost the wage less the price
        ``hour``; without it, what they really add to the roster's cost.
        """
        site = self.site
        idle = np.array([p for p in people if self.chosen[p, day] < 0], int)
        while len(idle):
            after = self.worked[idle, None] + site.hours
            if hour is None:
                below = lambda hours: np.maximum(0, (site.floor - site.slack)[idle, None] - hours)
                pay = site.rate[idle, None] * site.hours + UNPAID * site.wage * (below(after) - below(self.worked[idle, None]))
            else:
                pay = (site.rate - hour)[idle, None] * site.hours
            net = pay - site.covers @ (worth * (self.missing[day] > 0)).astype(np.float32) + site.barred[idle, day]
            net[after > site.cap[idle, None] + site.slack] = np.inf
            at, shape = np.unravel_index(net.argmin(), net.shape)
            if not net[at, shape] < -1e-6:
                break
            self.place(idle[at], day, shape)
            idle = np.delete(idle, at)

    def settle(self, day: int, people) -> None:
        """Cover what is still missing, then let each of ``people`` take their best shift given all others."""
        worth = np.full(self.missing.shape[1], MISSING * self.site.wage)
        self.fill(day, range(len(self.worked)), worth)
        for person in people:
            self.clear(person, day)
            self.fill(day, [person], worth)


def choose_shifts(site: Site, tries: int = 500, gap: float = 0.005, seed: int = 1) -> Roster:
    """A roster whose cost is within ``gap`` of the lower bound, or the best after ``tries`` changes."""
    bound, slot, hour = site.prices()
    rng = np.random.default_rng(seed)
    people, days = site.barred.shape[:2]
    roster = Roster(site)
    for day in range(days):
        roster.fill(day, range(people), slot[day], hour)
    for day in range(days):
        roster.settle(day, range(people))
    cost = roster.cost()
    for _ in range(tries):
        if cost - bound <= gap * cost:
            break
        before = roster.chosen.copy(), roster.missing.copy(), roster.worked.copy()
        some_days = rng.choice(days, min(days, rng.integers(1, 4)), replace=False)
        some_people = rng.permutation(people)[:people if rng.random() < 0.4 else rng.integers(2, 6)]
        for day in some_days:
            for person in some_people:
                roster.clear(person, day)
        for day in some_days:
            worth = slot[day] * rng.uniform(0.5, 1.8) * rng.uniform(0.7, 1.3, slot.shape[1])
            roster.fill(day, some_people, worth, hour if rng.random() < 0.6 else None)
        for day in some_days:
            roster.settle(day, some_people)
        if roster.cost() <= cost + 1e-9:
            cost = roster.cost()
        else:
            roster.chosen, roster.missing, roster.worked = before
    return roster


def widest_shifts(covers: np.ndarray) -> np.ndarray:
    """The distinct rows whose slots are not all in another row."""
    covers = np.unique(covers, axis=0)
    slots = covers.sum(1)
    return covers[((covers @ covers.T) == slots[:, None]).sum(1) == 1]


def least_shortfall(required: np.ndarray, options: list[np.ndarray], most_steps: int = 200_000) -> tuple[np.ndarray, bool]:
    """(people still missing in each slot, whether no choice of shifts leaves fewer missing in total).

    ``options`` lists per person the slots of each shift they may work. Branch and bound: people
    choose in turn, and a branch ends when slot prices prove that it cannot beat the best so far.
    Too many people in a slot do no harm here, so a shift within a longer one is never needed.
    """
    options = [widest_shifts(o * (required > 0)) for o in options if len(o)]
    price, bound = 0.5 * (required > 0), -1.0
    kept = price
    for step in 0.3 * 0.98 ** np.arange(200):
        best = [o[(o @ price).argmax()] for o in options]
        value = price @ required - sum(b @ price for b in best)
        if value > bound:
            bound, kept = value, price
        price = np.clip(price + step * (required - sum(best, np.zeros(len(required)))), 0, 1) * (required > 0)
    options.sort(key=lambda o: -(o @ kept).max())
    still = np.append(np.cumsum([(o @ kept).max() for o in options][::-1])[::-1], 0.0)
    found, steps, seen = required, 0, set()

    def branch(missing: np.ndarray, person: int) -> None:
        nonlocal found, steps
        steps += 1
        if missing.sum() < found.sum():
            found = missing
        if person == len(options) or steps > most_steps or (person, missing.tobytes()) in seen:
            return
        seen.add((person, missing.tobytes()))
        nexts = np.maximum(missing - options[person], 0)
        total = nexts.sum(1)
        if person == len(options) - 1:
            if total.min() < found.sum():
                found = nexts[total.argmin()]
            return
        least = np.ceil(nexts @ kept - still[person + 1] - 1e-6)
        for i in np.lexsort((total, nexts @ kept)):
            if least[i] >= found.sum():
                break
            branch(nexts[i], person + 1)

    branch(required, 0)
    return found, steps <= most_steps
