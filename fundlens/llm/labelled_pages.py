"""Labelled pages for the main-text model.

Small invented pages in the styles that sites use. Elements with the attribute
``main`` hold the article; all other text on a page is something else. The
model never sees the attribute.
"""

LABELLED_PAGES = [
    """<html><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/c">Contact</a></li></ul></nav>
    <div class="ad">Buy one, get one free.</div><article main><h1>Bridge opens early</h1><p>The new bridge over the river opened on
    Monday, two weeks before the date that the council had set.</p><p>Traffic was light.</p><ul><li>Two lanes in each direction</li>
    <li>A path for cyclists</li></ul></article><footer>&copy; 2020 The Paper. All rights reserved.</footer></body></html>""",
    """<html><body><header><a href="/">The Daily</a><p>News you can use</p></header><div id="cookie-notice"><p>We use cookies. By going on
    you accept our privacy policy.</p><button>Accept</button></div><main main><h1>How to prune roses</h1><p>Roses are best pruned in late
    winter, before new growth begins, with clean and sharp tools.</p><h2>What you need</h2><p>Gloves and shears.</p><blockquote>Cut just
    above a bud.</blockquote></main><aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten garden plants</a></li><li><a
    href="/2">Soil tests</a></li></ul></aside><footer><p>Imprint</p><p>Terms of use</p></footer></body></html>""",
    """<html><body><div class="top-menu"><a href="/a">Shop</a> <a href="/b">Blog</a></div><div class="content"><div class="post" main><h2>A week
    in the hills</h2><p>We set out at dawn and walked until noon, when the rain began and did not stop for hours.</p><p>It was cold.</p>
    <table><tr><td>Monday</td><td>12 km</td></tr><tr><td>Tuesday</td><td>9 km</td></tr></table></div><div class="comments"><h3>3
    comments</h3><div class="comment"><p>Thank you for writing this, I walked the same way last year and loved every step of it.</p></div><div
    class="comment"><p>Great!</p></div></div></div><div class="footer-links"><a href="/p">Privacy</a></div></body></html>""",
    """<html><body><div id="header"><h1>My site</h1></div><div id="nav"><ul><li><a href="/x">Archive</a></li></ul></div><div id="main" main><h1>Notes
    on sorting</h1><p>Sorting a list that nearly is in order takes little time with the right method, as each item moves a short way.</p>
    <pre>for x in items: place(x)</pre><p>See also <a href="/y">searching</a>.</p></div><div id="sidebar"><p>About the author: writes about code
    and lives by the sea with two cats.</p></div><div id="footer"><p>Powered by a small server. Copyright 2019.</p></div></body></html>""",
    """<html><body><div role="navigation"><a href="/">Start</a></div><section class="article-body" main><h1>Election result</h1><p>With all votes
    counted, the party of the mayor holds eleven of the twenty seats, one fewer than before.</p><p>Turnout rose.</p></section><section
    class="newsletter"><h3>Subscribe</h3><form><label>Your e-mail address</label><input><p>We never pass on your address to others.</p></form>
    </section><section class="related"><h3>Related stories</h3><a href="/r1">Mayor speaks</a></section><div class="banner-advert"><p>Cheap
    flights from nine pounds, book today.</p></div></body></html>""",
    """<html><body><nav class="breadcrumb"><a href="/">Home</a> / <a href="/s">Science</a></nav><article main><header><h1>Old light</h1><p>By a staff
    writer</p></header><p>Light from the far galaxy left it long before the earth was formed, and has been on its way ever since.</p><figure>
    <figcaption>The telescope at night</figcaption></figure><p>More will be known next year.</p></article><div id="comments"><article
    class="comment"><p>I do not believe a word of this, and neither should anybody who has ever looked up at the sky at night.</p></article></div>
    <div class="popup notice"><p>You have read two of three free articles.</p></div><footer><ul><li><a href="/j">Jobs</a></li></ul></footer></body></html>""",
    """<html><body><div class="wrapper"><div class="site-header"><p>Call us: 555 0100</p></div><div class="entry-content" main><p>The recipe is older than
    the house: flour, water, salt and time, and nothing else at all.</p><ol><li>Mix flour and water.</li><li>Wait for a day.</li></ol><h3>Baking</h3>
    <p>Bake until brown.</p></div><div class="share-buttons"><a href="/f">Share</a></div><div class="promo"><p>Our new book is out now, order it
    before the end of the month and save a third.</p></div></div><div class="disqus-thread"><p>Mine came out flat, what did I do wrong?</p></div></body></html>""",
    """<html><body><p main>A plain page without any structure can still hold a text that is worth keeping, like this one here.</p><p main>It may
    have a second paragraph that goes on for a while and ends with a full stop.</p><p><a href="/b">Back</a> <a href="/n">Next</a></p></body></html>""",
    """<html><body><ul class="menu"><li><a href="/1">Products</a></li><li><a href="/2">Support</a></li></ul><div class="text" main><h1>Release notes</h1>
    <p>This version starts faster and needs less memory when many files are open at once.</p><dl><dt>Fixed</dt><dd>A crash on start.</dd></dl></div>
    <form class="search"><p>Search this site</p></form><div class="cookie-banner"><p>This site uses cookies to count its visitors and to show
    adverts that fit your interests.</p></div><footer><p>Made with care in a small town by the river, since 2004.</p></footer></body></html>""",
]
