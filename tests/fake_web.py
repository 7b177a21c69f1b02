"""A fake HTTP client that returns scripted responses and records its calls. All data is synthetic."""

import json
import time
from pathlib import Path

from moodwire.sources.http import Response


class FakeWeb:
    """Returns the n-th scripted response for the n-th call to a URL, then repeats the last one.

    A response is a body, an HTTP error status or an exception to raise. Calls come from worker
    processes, so they are logged to a file.
    """

    def __init__(self, log_dir, responses):
        self.notes = Path(log_dir, "calls.jsonl")
        self.answers = responses
        self.notes.touch()

    def __call__(self, url, payload):
        call_index = sum(call["url"] == url for call in self.calls())
        with self.notes.open("a") as log_file:
            log_file.write(
                json.dumps({"url": url, "payload": payload, "at": time.time()}) + "\n"
            )
        responses = self.answers.get(
            json.loads(payload)["text"] if payload else url, [404]
        )
        response = responses[min(call_index, len(responses) - 1)]
        if isinstance(response, Exception):
            raise response
        return (
            Response(response, "error page")
            if isinstance(response, int)
            else Response(200, response)
        )

    def calls(self):
        return [json.loads(line) for line in self.notes.read_text().split("\n")[:-1]]

    def times(self, url_substring):
        return sorted(
            call["at"] for call in self.calls() if url_substring in call["url"]
        )
