import pytest
import tiktoken
from hypothesis import HealthCheck, settings

from answerloom.llm.queries import load_default_ranks
from answerloom.llm.splitting import SPLIT_PATTERN

settings.register_profile(
    "repeatable", derandomize=True, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def ranks():
    return load_default_ranks()


@pytest.fixture(scope="session")
def library_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
