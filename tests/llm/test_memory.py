"""Python workers keep one large model at a time."""

from __future__ import annotations

import weakref

from linkcorpus.llm.memory import drop_kept, kept


class Model:
    def __init__(self):
        self.itself = self


def test_a_worker_keeps_one_model_at_a_time():
    first = weakref.ref(kept("a", Model))
    assert kept("a", Model) is first()
    second = weakref.ref(kept("b", Model))
    assert first() is None and second() is not None
    drop_kept()
    assert second() is None
