"""The store's HTTP interface on a shared folder, so that every Spark worker talks to the same store.

``url`` names the folder. ``<db>/view.json`` holds a view's rows in key order, and
``<db>/broken.json`` the places of rows at which reads fail. Written documents
become files named by their id, which are never replaced. Every request leaves a
file in ``requests``.
"""

import json
import os
import uuid
from urllib.parse import parse_qs, urlsplit


class FileStore:
    def __init__(self, options):
        self.root = options["url"]

    def request(self, method, url, headers, body=None):
        os.makedirs(f"{self.root}/requests", exist_ok=True)
        with open(f"{self.root}/requests/{uuid.uuid4()}", "w") as out:
            out.write(f"{method} {url}")
        parts = urlsplit(url[len(self.root):])
        db = f"{self.root}/{parts.path.split('/')[1]}"
        return self.write(db, json.loads(body)["docs"]) if method == "POST" else self.read(db, parse_qs(parts.query))

    def write(self, db, docs):
        os.makedirs(f"{db}/docs", exist_ok=True)
        results = []
        for doc in docs:
            try:
                with open(f"{db}/docs/{doc['_id']}", "x") as out:
                    json.dump(doc, out)
                results.append({"id": doc["_id"], "ok": True})
            except FileExistsError:
                results.append({"id": doc["_id"], "error": "conflict"})
        return 201, json.dumps(results)

    def read(self, db, query):
        with open(f"{db}/view.json") as source:
            rows = json.load(source)
        if query["reduce"] == ["true"]:
            return 200, json.dumps({"rows": [{"key": None, "value": len(rows)}]})
        first = 0
        if "startkey" in query:
            place = json.loads(query["startkey"][0]), query["startkey_docid"][0]
            first = next(i for i, r in enumerate(rows) if (r["key"], r["id"]) >= place)
        first += int(query.get("skip", ["0"])[0])
        with open(f"{db}/broken.json") as source:
            if first in json.load(source):
                return 500, '{"error": "unknown_error"}'
        part = rows[first:first + int(query["limit"][0])]
        return 200, json.dumps({"total_rows": len(rows), "offset": first, "rows": part})
