"""Registered jobs by name, gathered from the job modules."""

from journey.jobs import attribution, customers, explore, feeds, model, scoring, training

MODULES = (training, explore, attribution, customers, scoring, feeds, model)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
