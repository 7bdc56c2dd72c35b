"""Tests for API pagination, retries and rate limiting, using mock responses and no network."""

import io
from unittest.mock import Mock, call
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from quotelake.sources import market_api
from tests.builders import at, coin, page, run

FINE = (200, page(coin("a")))
THROTTLED = (429, "{}")


@pytest.fixture
def sleep(monkeypatch):
    monkeypatch.setattr(market_api.time, "sleep", Mock())
    return market_api.time.sleep


@pytest.mark.parametrize(
    ("answers", "requests", "pauses"),
    [
        ([FINE] * 3, [(1, 1), (2, 1), (3, 1)], 3),
        (
            [FINE, THROTTLED, THROTTLED, FINE, FINE],
            [(1, 1), (2, 1), (2, 2), (2, 3), (3, 1)],
            3,
        ),
        ([THROTTLED] * 3, [(1, 1), (1, 2), (1, 3)], 0),
        ([FINE, TimeoutError()], [(1, 1), (2, 1)], 1),
        ([(200, "[]")], [(1, 1)], 1),
        ([(200, "<html>")], [(1, 1)], 1),
    ],
    ids=["fine", "third attempt", "refused", "no answer", "no data", "no JSON"],
)
def test_fetch_run_paginates_retries_and_pauses(sleep, answers, requests, pauses):
    log = market_api.fetch_run(
        run(1, at(0)), Mock(side_effect=answers), market_api.PAUSE_SECONDS
    )
    assert [(row["page_number"], row["attempt"]) for row in log] == requests
    assert sleep.call_args_list == [call(5)] * pauses


def test_transport_requests_250_usd_quotes_with_30_second_timeout(monkeypatch):
    urlopen = Mock(return_value=addinfourl(io.BytesIO(b"[1]"), {}, "", 200))
    monkeypatch.setattr(market_api, "urlopen", urlopen)
    assert market_api.HttpTransport("https://example.com/markets?list=top")({}, 2) == (
        200,
        "[1]",
    )
    urlopen.assert_called_once_with(
        "https://example.com/markets?list=top&vs_currency=usd&per_page=250&page=2",
        timeout=30,
    )


def test_transport_returns_http_error_as_response(monkeypatch):
    http_error = HTTPError("", 429, "Too Many Requests", {}, io.BytesIO(b"{}"))
    monkeypatch.setattr(market_api, "urlopen", Mock(side_effect=http_error))
    assert market_api.HttpTransport("https://example.com/markets")({}, 1) == THROTTLED
