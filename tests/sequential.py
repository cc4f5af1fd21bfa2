"""Brute-force, one-request-at-a-time versions of the change jobs.

Each function replays the requests in seq order against plain Python dicts,
exactly as a single-threaded desk would, and returns {seq: outcome tuple}.
They are the yardstick the distributed jobs are compared with.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

import pyarrow.parquet as pq

WS = re.compile(r"^[\s\ufeff]+|[\s\ufeff]+$")
ACTIVE = ("booked", "checked_in")


def trim(s):
    return None if s is None else WS.sub("", s)


def norm(s):
    return trim(s or "").lower()


def blank(s):
    return s is None or s == ""


def load(data_dir, name):
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def by_key(rows, key):
    out = {}
    for r in rows:
        out.setdefault(r[key], dict(r))
    return out


class State:
    def __init__(self, data_dir):
        self.rooms = by_key(load(data_dir, "rooms"), "room_id")
        self.customers = by_key(load(data_dir, "customers"), "customer_id")
        self.bookings = by_key(load(data_dir, "bookings"), "booking_id")
        self.invoices = by_key(load(data_dir, "invoices"), "invoice_id")
        self.services = by_key(load(data_dir, "services"), "service_id")
        self.lines = by_key(load(data_dir, "booking_services"), "id")
        self.last_line = max(self.lines, default=0)
        self.employees = by_key(load(data_dir, "employees"), "employee_id")
        self.desk = sorted(load(data_dir, "desk_requests"), key=lambda r: r["seq"])
        self.master = sorted(load(data_dir, "master_changes"), key=lambda r: r["seq"])
        self.signups = sorted(load(data_dir, "signups"), key=lambda r: r["seq"])
        self.sheet_rows = load(data_dir, "room_sheet_rows")

    def found(self, bid):
        b = self.bookings.get(bid) if bid is not None else None
        if b is None or b["customer_id"] not in self.customers or b["room_id"] not in self.rooms:
            return None
        return b

    def kind(self, *kinds):
        return [r for r in self.desk if r["kind"] in kinds]


def stay_end(ci, co):
    return co if co is not None else ci + dt.timedelta(days=1)


def cancel(s: State):
    out = {}
    for r in s.kind("cancel"):
        b = s.found(r["booking_id"])
        if b is None:
            out[r["seq"]] = (False, "BOOKING_NOT_FOUND")
        elif r["actor_role"] == "customer" and (r["actor_id"] is None
                                                or b["customer_id"] != r["actor_id"]):
            out[r["seq"]] = (False, "FORBIDDEN")
        elif b["status"] != "booked":
            out[r["seq"]] = (False, "INVALID_STATUS")
        else:
            b["status"] = "cancelled"
            s.rooms[b["room_id"]]["status"] = "available"
            out[r["seq"]] = (True, None)
    return out


def pay(s: State):
    out = {}
    for r in s.kind("pay"):
        inv = s.invoices.get(r["invoice_id"]) if r["invoice_id"] is not None else None
        b = s.found(inv["booking_id"]) if inv else None
        if inv is None or b is None:
            out[r["seq"]] = (False, "INVOICE_NOT_FOUND", 0)
            continue
        if inv["status"] == "paid":
            out[r["seq"]] = (False, "INVOICE_ALREADY_PAID", 0)
            continue
        method = r["payment_method"] if not blank(r["payment_method"]) else "cash"
        g = b["booking_group_id"]
        if r["group_flag"] and g is not None:
            hit = [i for i in s.invoices.values()
                   if i["booking_id"] in s.bookings
                   and s.bookings[i["booking_id"]]["booking_group_id"] == g
                   and i["status"] != "paid"]
        else:
            hit = [inv]
        for i in hit:
            i["status"] = "paid"
            i["payment_method"] = method
        out[r["seq"]] = (True, None, len(hit))
    return out


def check_in(s: State):
    out = {}
    for r in s.kind("check_in"):
        b = s.found(r["booking_id"])
        if b is None:
            out[r["seq"]] = (False, "BOOKING_NOT_FOUND", 0)
            continue
        c = s.customers[b["customer_id"]]
        if b["status"] != "booked":
            code = "INVALID_STATUS"
        elif blank(r["full_name"]) or blank(r["phone"]) or blank(r["cccd"]):
            code = "INCOMPLETE_INFO"
        elif norm(c["full_name"]) != norm(r["full_name"]):
            code = "NAME_MISMATCH"
        elif norm(c["phone"]) != norm(r["phone"]):
            code = "PHONE_MISMATCH"
        elif not blank(c["cccd"]) and norm(c["cccd"]) != norm(r["cccd"]):
            code = "CCCD_MISMATCH"
        else:
            code = None
        if code:
            out[r["seq"]] = (False, code, 0)
            continue
        if blank(c["cccd"]):
            c["cccd"] = trim(r["cccd"])
        g = b["booking_group_id"]
        if r["group_flag"] and g is not None:
            members = [m for m in s.bookings.values() if m["booking_group_id"] == g
                       and m["status"] == "booked"]
        else:
            members = [b]
        for m in members:
            m["status"] = "checked_in"
            if m["room_id"] in s.rooms:
                s.rooms[m["room_id"]]["status"] = "checked_in"
        out[r["seq"]] = (True, None, len(members))
    return out


def check_out(s: State, as_of=dt.date(2025, 7, 1)):
    out = {}
    for r in s.kind("check_out"):
        b = s.found(r["booking_id"])
        if b is None:
            out[r["seq"]] = (False, "BOOKING_NOT_FOUND", 0, None)
            continue
        if b["status"] != "checked_in":
            out[r["seq"]] = (False, "INVALID_STATUS", 0, None)
            continue
        sur = r["surcharges"] or {}
        extra = sum((sur.get(k) or Decimal(0)) for k in
                    ("checkin_early", "checkout_late", "extra_people", "extra_bed"))
        g = b["booking_group_id"]
        if r["group_flag"] and g is not None:
            members = [m for m in s.bookings.values() if m["booking_group_id"] == g
                       and m["status"] == "checked_in" and m["room_id"] in s.rooms]
        else:
            members = [b]
        total = Decimal(0)
        for m in sorted(members, key=lambda x: x["booking_id"]):
            nights = m["total_nights"]
            if not nights:
                end = m["check_out"] or as_of
                nights = max(1, (end - m["check_in"]).days)
            room = nights * s.rooms[m["room_id"]]["price"]
            svc = sum((s.services[l["service_id"]]["price"] * l["quantity"]
                       for l in s.lines.values()
                       if l["booking_id"] == m["booking_id"] and l["quantity"] is not None
                       and l["service_id"] in s.services), Decimal(0))
            line_total = room + svc + extra
            total += line_total
            own = [i for i in s.invoices.values() if i["booking_id"] == m["booking_id"]]
            for i in own:
                i.update(room_amount=room, service_amount=svc, total_amount=line_total)
            if not own:
                nid = max(s.invoices, default=0) + 1
                s.invoices[nid] = {"invoice_id": nid, "booking_id": m["booking_id"],
                                   "room_amount": room, "service_amount": svc,
                                   "total_amount": line_total, "status": "unpaid"}
            m["status"] = "checked_out"
            m["total_nights"] = nights
            s.rooms[m["room_id"]]["status"] = "dirty"
        out[r["seq"]] = (True, None, len(members), total)
    return out


def extend(s: State):
    out = {}
    for r in s.kind("extend"):
        new = r["new_check_out"]
        b = s.found(r["booking_id"])
        if new is None:
            code = "CHECK_OUT_MISSING"
        elif b is None:
            code = "BOOKING_NOT_FOUND"
        elif b["status"] not in ACTIVE:
            code = "INVALID_STATUS"
        elif r["actor_role"] == "customer" and (r["actor_id"] is None
                                                or b["customer_id"] != r["actor_id"]):
            code = "FORBIDDEN"
        elif new <= b["check_in"]:
            code = "CHECK_OUT_BEFORE_CHECK_IN"
        elif new <= stay_end(b["check_in"], b["check_out"]):
            code = "CHECK_OUT_BEFORE_ORIGINAL"
        elif b["check_out"] is not None and any(
                o["booking_id"] != b["booking_id"] and o["room_id"] == b["room_id"]
                and o["status"] in ACTIVE and o["check_in"] < new
                and stay_end(o["check_in"], o["check_out"]) > b["check_out"]
                for o in s.bookings.values()):
            code = "ROOM_OVERLAP"
        else:
            code = None
        if code:
            out[r["seq"]] = (False, code, None, None)
            continue
        b["check_out"] = new
        b["total_nights"] = max(1, (new - b["check_in"]).days)
        out[r["seq"]] = (True, None, new, b["total_nights"])
    return out


def housekeeping(s: State):
    out = {}
    for r in s.kind("clean_start", "clean_finish", "clean_confirm"):
        room = s.rooms.get(r["room_id"]) if r["room_id"] is not None else None
        if room is None:
            out[r["seq"]] = (False, "ROOM_NOT_FOUND", None)
            continue
        st, k = room["status"], r["kind"]
        if k == "clean_start":
            ok, new, code = st == "dirty", "cleaning", "INVALID_STATUS_DIRTY"
        elif k == "clean_finish":
            ok, new, code = st == "cleaning", "inspected", "INVALID_STATUS_CLEANING"
        else:
            ok, new, code = st in ("dirty", "cleaning", "inspected"), "available", \
                "INVALID_STATUS_CONFIRM"
        if ok:
            room["status"] = new
            out[r["seq"]] = (True, None, new)
        else:
            out[r["seq"]] = (False, code, st)
    return out


def add_charges(s: State):
    out = {}
    for r in s.kind("add_charge"):
        svc = s.services.get(r["service_id"]) if r["service_id"] is not None else None
        if svc is None:
            out[r["seq"]] = (False, "SERVICE_NOT_FOUND", None, None)
        else:
            q = r["quantity"] if r["quantity"] else 1
            s.last_line = nid = s.last_line + 1
            s.lines[nid] = {"id": nid, "booking_id": r["booking_id"], "service_id": r["service_id"], "quantity": q}
            out[r["seq"]] = (True, None, q, svc["price"])
    return out


def remove_charges(s: State):
    out = {}
    for r in s.kind("remove_charge"):
        lid = r["line_id"]
        had = lid is not None and lid in s.lines
        if had:
            del s.lines[lid]
        out[r["seq"]] = (True, had)
    return out


def admit(s: State, as_of=dt.date(2025, 7, 1)):
    out = {}
    for r in s.kind("book"):
        rooms = r["room_ids"] if r["room_ids"] is not None else (
            [r["room_id"]] if r["room_id"] is not None else [])
        cust = r["actor_id"] if r["actor_role"] == "customer" else r["customer_id"]
        code = None
        if not cust:
            code = "CUSTOMER_ID_MISSING"
        elif not rooms:
            code = "ROOM_IDS_EMPTY"
        elif r["check_in"] is None:
            code = "CHECK_IN_MISSING"
        else:
            ci = r["check_in"]
            end = stay_end(ci, r["check_out"])
            for rid in rooms:
                room = s.rooms.get(rid) if rid is not None else None
                if room is None:
                    code = "ROOM_NOT_FOUND"
                elif room["status"] == "maintenance":
                    code = "ROOM_MAINTENANCE"
                elif any(b["room_id"] == rid and b["status"] in ACTIVE and b["check_in"] < end
                         and stay_end(b["check_in"], b["check_out"]) > ci
                         for b in s.bookings.values()):
                    code = "ROOM_OVERLAP"
                if code:
                    break
        if code:
            out[r["seq"]] = (False, code, 0)
            continue
        nid = max(s.bookings) if s.bookings else 0
        for rid in rooms:
            nid += 1
            s.bookings[nid] = {"booking_id": nid, "customer_id": cust, "room_id": rid,
                               "check_in": r["check_in"], "check_out": r["check_out"],
                               "status": "booked", "booking_group_id": None,
                               "total_nights": None}
            if r["check_in"] <= as_of and (r["check_out"] is None or r["check_out"] > as_of):
                s.rooms[rid]["status"] = "booked"
        out[r["seq"]] = (True, None, len(rooms))
    return out


def desk(s: State):
    """Requests of all kinds in seq order, each on the state that the one before left."""
    jobs = {"book": admit, "cancel": cancel, "check_in": check_in, "check_out": check_out, "extend": extend, "pay": pay,
            "add_charge": add_charges, "remove_charge": remove_charges,
            **dict.fromkeys(("clean_start", "clean_finish", "clean_confirm"), housekeeping)}
    out = {}
    for r in list(s.desk):
        if r["kind"] in jobs:
            s.desk = [r]
            ok, code, *_ = jobs[r["kind"]](s)[r["seq"]]
            out[r["seq"]] = (ok, None if r["kind"] == "remove_charge" else code)
    return out


def register(s: State):
    out = {}
    emails = {norm(c["email"]) for c in s.customers.values() if c["email"] is not None}
    phones = {c["phone"] for c in s.customers.values() if c["phone"] is not None}
    for r in s.signups:
        if blank(r["full_name"]) or blank(r["email"]) or blank(r["phone"]):
            out[r["seq"]] = (False, "MISSING_FIELDS", None)
            continue
        if norm(r["email"]) in emails or r["phone"] in phones:
            out[r["seq"]] = (False, "EMAIL_PHONE_EXISTS", None)
            continue
        emails.add(norm(r["email"]))
        phones.add(r["phone"])
        p = r["phone"]
        country = ("Hoa Kỳ" if p.startswith("+1") else "Nhật Bản" if p.startswith("+81")
                   else "Hàn Quốc" if p.startswith("+82") else "Việt Nam")
        out[r["seq"]] = (True, None, country)
    return out


def customer_changes(s: State):
    out = {}
    rows = dict(s.customers)
    nid = max(rows) if rows else 0
    for r in [m for m in s.master if m["entity"] == "customer"]:
        op, tid = r["op"], r["target_id"]
        if op == "insert":
            nid += 1
            rows[nid] = {"customer_id": nid, "full_name": r["full_name"]}
            out[r["seq"]] = (True, None, 1)
        elif op == "update":
            if r["actor_role"] == "customer" and tid != r["actor_id"]:
                out[r["seq"]] = (False, "FORBIDDEN", 0)
            elif tid in rows:
                rows[tid]["full_name"] = r["full_name"]
                out[r["seq"]] = (True, None, 1)
            else:
                out[r["seq"]] = (True, None, 0)
        else:
            if r["actor_role"] != "Giám đốc":
                out[r["seq"]] = (False, "FORBIDDEN", 0)
            elif tid not in rows:
                out[r["seq"]] = (False, "CUSTOMER_NOT_FOUND", 0)
            else:
                del rows[tid]
                out[r["seq"]] = (True, None, 1)
    return out, rows


def room_changes(s: State, audit=None):
    out = {}
    rows = {k: dict(v) for k, v in s.rooms.items()}
    nid = max(rows) if rows else 0
    for r in [m for m in s.master if m["entity"] == "room"]:
        op, tid = r["op"], r["target_id"]
        if op == "insert":
            nid += 1
            st = r["status"] if r["status"] is not None else "available"
            rows[nid] = {"room_id": nid, "room_number": r["room_number"], "status": st}
            out[r["seq"]] = (True, None, st)
        elif tid not in rows:
            out[r["seq"]] = (False, "ROOM_NOT_FOUND", None)
        elif op == "update":
            if audit is not None:
                audit.append((tid, rows[tid].get("room_number"), r["room_number"],
                              rows[tid].get("status"), r["status"]))
            rows[tid].update(room_number=r["room_number"], room_type=r["room_type"],
                             price=r["price"], status=r["status"])
            out[r["seq"]] = (True, None, r["status"])
        else:
            del rows[tid]
            out[r["seq"]] = (True, None, None)
    return out, rows


def service_changes(s: State):
    rows = {k: (v["service_name"], v["price"]) for k, v in s.services.items()}
    nid = max(rows) if rows else 0
    for r in [m for m in s.master if m["entity"] == "service"]:
        op, tid = r["op"], r["target_id"]
        if op == "insert":
            nid += 1
            rows[nid] = (r["service_name"], r["price"])
        elif op == "update" and tid in rows:
            rows[tid] = (r["service_name"], r["price"])
        elif op == "delete":
            rows.pop(tid, None)
    return rows


def employee_changes(s: State):
    out = {}
    rows = {k: dict(v) for k, v in s.employees.items()}
    nid = max(rows) if rows else 0
    for r in [m for m in s.master if m["entity"] == "employee"]:
        op, tid = r["op"], r["target_id"]
        if op == "insert":
            if blank(r["full_name"]) or blank(r["username"]) or blank(r["role"]):
                out[r["seq"]] = (False, "MISSING_FIELDS")
            elif any((e["username"] or "").lower() == r["username"].lower()
                     for e in rows.values() if e["username"] is not None):
                out[r["seq"]] = (False, "USERNAME_ALREADY_EXISTS")
            else:
                nid += 1
                rows[nid] = {"employee_id": nid, "username": r["username"]}
                out[r["seq"]] = (True, None)
        elif tid not in rows:
            out[r["seq"]] = (False, "EMPLOYEE_NOT_FOUND")
        elif op == "update":
            rows[tid]["username"] = r["username"]
            out[r["seq"]] = (True, None)
        elif tid == r["actor_id"]:
            out[r["seq"]] = (False, "CANNOT_DELETE_SELF")
        else:
            del rows[tid]
            out[r["seq"]] = (True, None)
    return out, rows


SHEET_STATUS = {"Trống": "available", "Đang ở": "checked_in", "Đã đặt": "booked",
                "Bảo trì": "maintenance"}
PLAIN = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def sheet_row(cells):
    def field(*headers):
        for h in headers:
            for c in cells:
                if c["header"] == h and c["value"] not in (None, ""):
                    return c["value"]
        return None
    number = field("Số phòng")
    if (any(c["header"] == "STT" and c["value"] == "sep=," for c in cells)
            or any(c["header"] == "sep=," for c in cells) or (number and "sep=" in number)):
        return None
    number = field("Số phòng", "room_number")
    rtype = field("Loại phòng", "room_type")
    raw = field("Giá phòng", "price", "Giá/đêm")
    price = Decimal(0) if raw is None else (
        Decimal(raw).quantize(Decimal("0.01")) if PLAIN.match(raw) else None)
    st = field("Trạng thái", "status")
    status = "available" if st is None else SHEET_STATUS.get(trim(st), trim(st))
    return number, rtype, price, status


def room_import(s: State):
    counts = {}
    by_number = {}
    for room in sorted(s.rooms.values(), key=lambda x: -x["room_id"]):
        by_number[norm(room["room_number"])] = room
    seen = set()
    for row in sorted(s.sheet_rows, key=lambda x: (x["file"], x["row_no"])):
        if (row["file"], row["row_no"]) in seen:
            continue
        seen.add((row["file"], row["row_no"]))
        c = counts.setdefault(row["file"], [0, 0, 0])
        n = sheet_row(row["cells"])
        if n is None:
            continue
        number, rtype, price, status = n
        if number is None or rtype is None or price is None:
            c[2] += 1
            continue
        key = norm(number)
        if key in by_number:
            by_number[key].update(room_type=rtype, price=price, status=status)
            c[1] += 1
        else:
            by_number[key] = {"room_number": trim(number), "room_type": rtype, "price": price,
                              "status": status}
            c[0] += 1
    return {f: tuple(v) for f, v in counts.items()}
