"""Test doubles for the external stores. Neither starts a server or opens a port."""

import json
import uuid
from contextlib import closing

from topupwatch.storage.key_value import KeyValueStore


def create_recording_store(log_dir):
    """Create a fake key-value store whose clients run in other processes and log commands to files."""
    log_dir.mkdir()

    class RecordingClient:
        def __init__(self):
            self.commands = []

        def pipeline(self, transaction):
            assert transaction
            return RecordingClient()

        def hset(self, key, field, value):
            self.commands.append([f"{key} {field}", value])

        def mset(self, values):
            self.commands.extend(values.items())

        def pexpireat(self, key, expires_at_ms):
            self.commands.append([f"{key} deadline", expires_at_ms])

        def execute(self):
            (log_dir / uuid.uuid4().hex).write_text(json.dumps(self.commands))

        def close(self):
            pass

    return KeyValueStore(RecordingClient)


def read_recorded_values(log_dir):
    """Replay the recorded transactions and return the store's final state."""
    files = sorted(log_dir.iterdir(), key=lambda file: file.stat().st_mtime_ns)
    return {key: value for file in files for key, value in json.loads(file.read_text())}


def create_embedded_database(spark, *statements):
    """Create an in-memory Derby database in the Spark driver JVM and return its JDBC URL."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as connection:
        for statement in statements:
            connection.createStatement().execute(statement)
    return url
