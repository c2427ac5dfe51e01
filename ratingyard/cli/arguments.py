"""Parsers for command-line argument values. Each parser's docstring is used as its help text."""

import json
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from urllib.parse import parse_qsl

from ratingyard.operators.cells import RowRequest
from ratingyard.operators.layouts import DelimitedLines, JsonLines, Layout
from ratingyard.sources.topics import FolderTopic, KafkaTopic, Topic
from ratingyard.streaming.dedupe import Watermark
from ratingyard.streaming.senders import TopicSpec

TOPIC_PATTERN = re.compile(r"(?P<name>[\w.-]+)@(?P<place>[^?]+)(\?(?P<options>.*))?")

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """a duration such as 45s, 30m, 12h or 7d"""
    if text[-1:] not in _UNITS:
        raise ValueError(text)
    return timedelta(**{_UNITS[text[-1]]: float(text[:-1])})


def topic(text: str) -> Topic:
    """NAME@kafka://HOST:PORT or NAME@FOLDER, optionally followed by ?OPTION=VALUE&..."""
    if not (match := TOPIC_PATTERN.fullmatch(text)):
        raise ValueError(text)
    options = dict(parse_qsl(match["options"] or "", strict_parsing=True))
    if match["place"].startswith("kafka://"):
        return KafkaTopic(
            match["name"], match["place"].removeprefix("kafka://"), options
        )
    return FolderTopic(match["name"], match["place"], options)


def layout(text: str) -> Layout:
    """JSON with names, epoch_seconds, category_pattern; for delimited text: columns, delimiter"""
    config = json.loads(text)
    return DelimitedLines(**config) if "columns" in config else JsonLines(**config)


def senders(text: str) -> list[TopicSpec]:
    """JSON mapping each topic, as NAME@PLACE, to its layout settings"""
    configs = dict(json.loads(text))
    return [
        TopicSpec(topic(name), layout(json.dumps(config)))
        for name, config in configs.items()
    ]


def horizon(text: str) -> Watermark:
    """COLUMN:DURATION, the watermark beyond which late rows are dropped and state is evicted"""
    column, delay = text.split(":")
    return Watermark(column, duration(delay))


def names(text: str) -> list[str]:
    """comma-separated names"""
    return text.split(",")


def locations(text: str) -> dict[str, str]:
    """comma-separated NAME=PATH pairs, or an empty string for none"""
    return dict(pair.split("=", 1) for pair in text.split(",") if pair)


def row_requests(text: str) -> dict[str, RowRequest]:
    """JSON mapping each request name to a key, a start and stop, or a prefix"""
    return {
        name: RowRequest(**bounds) for name, bounds in dict(json.loads(text)).items()
    }


def fields(dataclass_type: type) -> Callable[[str], object]:
    """Return a parser that builds the given dataclass from JSON."""

    def settings(text: str) -> object:
        """JSON with the fields that differ from the default"""
        return dataclass_type(**json.loads(text))

    return settings


ARGUMENT_PARSERS = {
    timedelta: duration,
    Topic: topic,
    Layout: layout,
    Sequence[TopicSpec]: senders,
    Watermark: horizon,
    Sequence[str]: names,
    Mapping[str, str]: locations,
    Mapping[str, RowRequest]: row_requests,
}
