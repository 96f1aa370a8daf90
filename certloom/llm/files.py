"""Binary files in shared storage, as tasks read and write them."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow.fs import LocalFileSystem

from certloom.shipping import register_module_by_value
from certloom.sinks.named_files import open_file_system, write_file

register_module_by_value(__name__)


def write_atomic(uri: str, chunks: Iterable[bytes]) -> None:
    """Write a file from a stream of bytes. It appears only once it is complete."""
    write_file(*open_file_system(uri), chunks)


def open_stream(uri: str) -> pa.NativeFile:
    """A file's bytes as they are stored, whatever its name suggests."""
    file_system, path = open_file_system(uri)
    return file_system.open_input_stream(path, compression=None)


def memory_map_array(uri: str, dtype: str) -> np.ndarray:
    """A flat file of numbers, memory-mapped. From a store that is not mounted it is fetched instead."""
    file_system, path = open_file_system(uri)
    with (
        pa.memory_map(path)
        if isinstance(file_system, LocalFileSystem)
        else file_system.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)
